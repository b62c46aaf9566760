"""Terms, earned premium, subtotals, histories and suggestions against SQL and plain Python."""

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from tessera.operators.similarity import name_pieces, similar_names
from tessera.plans import suggestions, terms
from tests.conftest import assert_same_rows, duck

CASES = [
    (terms.policies_in_force, terms.POLICIES_IN_FORCE_SQL),
    (terms.earned_premium_by_month, terms.EARNED_PREMIUM_BY_MONTH_SQL),
    (terms.premium_subtotals, terms.PREMIUM_SUBTOTALS_SQL),
    (terms.client_handler_history, terms.CLIENT_HANDLER_HISTORY_SQL),
    (suggestions.mapping_suggestions, suggestions.MAPPING_SUGGESTIONS_SQL),
    (suggestions.fx_rate_as_of, suggestions.FX_RATE_AS_OF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base), sql, digits=4)


def test_parts_of_a_premium_add_up(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(300):  # made-up policies, among them reversed, missing and very long terms
        start = date(2020, 1, 1) + timedelta(rng.randrange(900))
        end = start + timedelta(rng.choice([-3, 0, 1, 30, 365, 366, 4000]))
        rows.append(("s", date(2021, 5, 7), rng.choice([start, start, None]), end, rng.choice([None, 1.0, -7.0, float(rng.randrange(-10**9, 10**12))])))
    got = terms.earned_by_month(spark.createDataFrame(rows, "DataSource string, InvoiceDate date, InceptionDate date, ExpiryDate date, PremiumUsd double"))
    want = {}
    for _, invoiced, start, end, premium in rows:
        cents = Fraction(premium or 0) * 100
        if not start or end <= start:
            want[invoiced.replace(day=1)] = want.get(invoiced.replace(day=1), 0) + cents
            continue
        earned = lambda day: int(Decimal(abs(cents).numerator * (day - start).days * 10 // (end - start).days).scaleb(-1).quantize(Decimal(1), ROUND_HALF_UP))
        month = start.replace(day=1)
        while month < end:
            following = (month + timedelta(32)).replace(day=1)
            part = earned(min(following, end)) - earned(max(month, start))
            want[month] = want.get(month, 0) + (part if cents >= 0 else -part)
            month = following
    assert {r["Month"]: r["EarnedPremiumUsd"] * 100 for r in got.collect()} == want
    assert sum(want.values()) == sum(Fraction(r[4] or 0) * 100 for r in rows)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.55, 0.8, 1.0])
def test_no_similar_name_is_missed(spark, threshold):
    rng = random.Random(9)
    words = ["Harbor", "Insurance", "Co.", "Ltd", "株式会社", "Mutual", "of", "Bảo", "hiểm", "A", "&", "Re"]
    names = sorted({" ".join(rng.sample(words, rng.randrange(1, 6))) for _ in range(250)} | {"", "--", "ab"})
    given = spark.createDataFrame([(n,) for n in [*names, None, names[3]]], "name string")
    pieces = {r[0]: set(r[1]) for r in given.select("name", name_pieces("name")).collect() if r[0] is not None}
    left, right = given.filter("name > 'H'"), given.filter("name IS NULL OR name < 'M'")
    got = {(r["left"], r["right"]): r["similarity"] for r in similar_names(left, right, threshold).collect()}
    want = {(a, b): len(pieces[a] & pieces[b]) / len(pieces[a] | pieces[b]) for a in names if a > "H" for b in names if b < "M" if pieces[a] | pieces[b]}
    assert got == {pair: share for pair, share in want.items() if share >= threshold} and got
    assert pieces["ab"] == {"AB"} and not pieces["--"]
