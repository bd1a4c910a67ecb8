"""Returns, product pairs, histories, audits and forecasts against plain loops over small made-up rows."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations

import pytest

from tests.conftest import GOLDEN, raw_frame
from tillroll import jobs, schemas
from tillroll.plans import baskets, forecast, history, returns
from tillroll.plans import ods as ods_plan
from tillroll.plans.staging import staging_clean, staging_rejects


def staged(spark, rows):
    """Staging rows from (invoice, stock code, quantity, time, price, customer)."""
    full = [(i, s, "x", q, t, Decimal(p), c, "UK", "S", dt.datetime(2026, 1, 1), "f") for i, s, q, t, p, c in rows]
    return spark.createDataFrame(full, schemas.STAGING)


def plain_returns(rows):
    """Serve the returns one after another from the oldest units left."""
    out = Counter()
    for item in {(c, s) for _, s, _, _, _, c in rows}:
        mine = [r for r in rows if (r[5], r[1]) == item]
        left = [[r, r[2]] for r in sorted((r for r in mine if r[2] > 0), key=lambda r: (r[3], r[0], Decimal(r[4])))]
        for invoice, _, quantity, ts, _, _ in sorted((r for r in mine if r[2] < 0), key=lambda r: (r[3], r[0])):
            need = -quantity
            for sale in left:
                take = min(need, sale[1]) if sale[0][3] <= ts else 0
                if take:
                    sale[1] -= take
                    need -= take
                    out[(invoice, *item, sale[0][0], ts, sale[0][3], Decimal(sale[0][4]))] += take
            if need:
                out[(invoice, *item, None, ts, None, None)] += need
    return out


def test_returns_match_a_plain_loop(spark):
    rng = random.Random(4)
    rows, start = [], dt.datetime(2025, 1, 1)
    for k in range(700):
        ts = start + dt.timedelta(days=rng.randrange(120), hours=rng.randrange(3))
        quantity = rng.choice([1, 2, 5, 40, 700]) * rng.choice([1, 1, -1])
        rows.append((f"i{k % 400}", rng.choice("AB"), quantity, ts, rng.choice(["1.5", "2.25"]), rng.choice([1, 1, 2])))
    rows = list(dict.fromkeys(rows))
    matches = returns.match_returns(staged(spark, rows)).collect()
    got = Counter()
    for r in matches:
        price = None if r.unit_price is None else r.unit_price.normalize()
        got[(r.return_invoice_no, r.customer_id, r.stock_code, r.sale_invoice_no, r.return_ts, r.sale_ts, price)] += r.units
    assert got == Counter({(*k[:6], None if k[6] is None else k[6].normalize()): n for k, n in plain_returns(rows).items()})


def test_net_revenue_and_returns_agree(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    matched, months = jobs.returns_to_sales(spark, folder).collect(), jobs.monthly_net_revenue(spark, folder).collect()
    assert len({tuple(r)[:4] for r in matched}) == len(matched) > 0
    assert sum(m.returned_revenue for m in months) == sum(r.sale_amount or 0 for r in matched) > 0
    assert sum(m.unmatched_units for m in months) == sum(r.units for r in matched if r.sale_invoice_no is None)
    assert all(0 <= m.returned_revenue <= m.gross_revenue and m.net_revenue == m.gross_revenue - m.returned_revenue for m in months)
    lines = returns.sold_and_returned(jobs.invoice_rows(spark, folder))
    assert sum(r.units for r in matched) == -lines.where("quantity < 0").groupBy().sum("quantity").first()[0]


@pytest.mark.parametrize("chunk", [256, 5])
def test_associations_and_recommendations_match_counting_all_pairs(spark, chunk):
    rng = random.Random(7)
    # The last basket holds every product.
    contents = {f"i{k}": {f"p{min(int(rng.expovariate(0.15)), 39)}" for _ in range(rng.randrange(1, 7))} for k in range(150)}
    contents["big"] = {f"p{k}" for k in range(40)}
    customer = {i: k % 30 for k, i in enumerate(contents)}
    ts = dt.datetime(2025, 1, 1)
    rows = [(i, s, 1 + n, ts, "1", customer[i]) for i, c in contents.items() for s in c for n in range(2)]
    staging = staged(spark, rows)
    rules = baskets.product_associations(staging, 0.02, chunk)
    single = Counter(s for c in contents.values() for s in c)
    pairs = Counter(p for c in contents.values() for p in permutations(c, 2))
    total = len(contents)
    expected = {p: (n, n / total, n / single[p[0]], n / single[p[0]] * total / single[p[1]]) for p, n in pairs.items() if n / total >= 0.02}
    got = {(r.antecedent, r.consequent): tuple(r)[2:] for r in rules.collect()}
    assert got.keys() == expected.keys() and all(got[p] == pytest.approx(expected[p]) for p in got)
    assert all(got[(a, b)][3] == got[(b, a)][3] for a, b in got)

    bought = defaultdict(set)
    for i, c in contents.items():
        bought[customer[i]] |= c
    for who, have in bought.items():
        best = {}
        for (a, b), (_, _, confidence, _) in expected.items():
            if a in have and b not in have:
                best[b] = min(best.get(b, (0, "")), (-confidence, a))
        bought[who] = [(k + 1, b, -s, a) for k, (s, b, a) in enumerate(sorted((s, b, a) for b, (s, a) in best.items())[:4])]
    found = defaultdict(list)
    for r in baskets.recommendations(staging, rules, 4).orderBy("customer_id", "rank").collect():
        found[r.customer_id].append((r.rank, r.stock_code, r.score, r.because_of))
    assert dict(found) == {k: v for k, v in bought.items() if v}


def test_products_that_rules_lead_to_are_reduced_before_they_move(spark):
    baskets_of = {f"i{k}": [f"p{n}" for n in range(8) if (k + n) % 3] for k in range(12)}
    staging = staged(spark, [(i, s, 1, dt.datetime(2025, 1, 1), "1", int(i[1:])) for i, c in baskets_of.items() for s in c[:4]])
    rules = baskets.product_associations(staging, 0.01)
    found = baskets.recommendations(staging, rules, 3)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Sorting or shuffling them would put every pair of a purchase and a rule on disk.
    assert "SortAggregate" not in plan and "LeftAnti" not in plan
    assert found.count() and found.exceptAll(baskets.recommendations(staging, rules, 3, task_rows=4)).isEmpty()


def deliveries(spark):
    """Made-up deliveries in which names and countries change, come back and are sent again."""
    rng = random.Random(3)
    frames = []
    for day in range(1, 6):
        rows = [
            (rng.choice(["S1", "S2"]), str(rng.randrange(40)), rng.choice("AB"), rng.choice(["MUG", "CUP", "POT"]), "1",
             f"2025-01-{rng.randrange(10, 10 + 3 * day)} 10:00:00", rng.choice(["2.5", "0"]), str(rng.randrange(3)), rng.choice(["UK", "Italy", "Spain"]))
            for _ in range(8)
        ]
        frames.append(raw_frame(spark, rows * 2 + (GOLDEN if day % 2 else []), dt.datetime(2026, 1, day), f"f{6 - day // 2}.xlsx"))
    return frames


def test_history_matches_a_rebuild_after_each_delivery(spark):
    raw, values = None, defaultdict(list)
    for day, frame in enumerate(deliveries(spark), 1):
        raw = frame if raw is None else raw.unionByName(frame)
        staging = staging_clean(raw).cache()
        winners = ods_plan.ranked_customer_countries(staging).where("country_rank = 1")
        now = {("customer", str(r.customer_id)): r.country for r in winners.collect()}
        now |= {("product", r.stock_code): r.product_description for r in ods_plan.products(staging).collect()}
        for key, value in now.items():
            if not values[key] or values[key][-1][1] != value:
                values[key].append((dt.datetime(2026, 1, day), value))
    expected = {
        (*key, start, after[0] if after else None, value)
        for key, runs in values.items() for (start, value), after in zip(runs, [*runs[1:], None])
    }
    got = [tuple(r) for r in history.dimension_history(staging_clean(raw)).collect()]
    assert set(got) == expected and len(got) == len(expected) > 8


def test_audit_accounts_for_every_row(spark):
    frames = deliveries(spark)
    raw = frames[0]
    for f in frames[1:]:
        raw = raw.unionByName(f)
    place = lambda r: (r._source_file, r.source_sheet)
    landed, rejected = Counter(map(place, raw.collect())), Counter(map(place, staging_rejects(raw).collect()))
    kept = staging_clean(raw).collect()
    staged_rows, amounts = Counter(map(place, kept)), Counter()
    for r in kept:
        amounts[place(r)] += r.quantity * r.unit_price
    audit = history.load_audit(raw).collect()
    assert {place(r): (r.landed, r.rejected, r.staged, r.staged_amount) for r in audit} == {
        p: (n, rejected[p], staged_rows[p], amounts[p]) for p, n in landed.items()
    }
    assert all(r.landed == r.rejected + r.repeated + r.resent + r.staged for r in audit)
    home = {tuple(r)[:8]: r._source_file for r in kept}
    typed = staging_clean(raw.limit(0)).columns[:8]
    from tillroll.plans.staging import staging_typed

    copies = Counter(place(r) for r in staging_typed(raw).collect() if home.get(tuple(r[c] for c in typed), r._source_file) != r._source_file)
    assert {place(r): r.resent for r in audit} == {p: copies[p] for p in landed}


def test_forecast_is_near_the_plain_mean_or_better(spark, data_dir):
    staging = jobs.warehouse(spark, f"{data_dir}/sf0.01").staging
    rows = forecast.product_demand_forecast(staging).collect()
    products = staging.select("stock_code").distinct().count()
    assert len(rows) == 8 * products and len({(r.stock_code, r.week_start) for r in rows}) == len(rows)
    weeks = sorted({r.week_start for r in rows})
    latest = staging.agg({"invoice_ts": "max"}).first()[0].date()
    assert weeks[4] == latest - dt.timedelta(days=latest.weekday()) and all(w.weekday() == 0 for w in weeks)
    sold = Counter()
    for r in staging.select("stock_code", "quantity", "invoice_ts").collect():
        day = r.invoice_ts.date()
        sold[(r.stock_code, day - dt.timedelta(days=day.weekday()))] += r.quantity
    error = plain = 0.0
    for r in rows:
        assert math.isfinite(r.forecast_units) and r.forecast_units >= 0
        assert r.actual_units == (sold[(r.stock_code, r.week_start)] if r.week_start < weeks[4] else None)
        if r.actual_units is not None:
            mean = sum(math.log1p(sold[(r.stock_code, weeks[0] - dt.timedelta(weeks=k))]) for k in range(1, 9)) / 8
            error += (math.log1p(r.forecast_units) - math.log1p(r.actual_units)) ** 2
            plain += (mean - math.log1p(r.actual_units)) ** 2
    print("error ratio", error / plain)
    assert error <= 1.02 * plain


def test_nothing_sold_forecasts_nothing(spark):
    assert forecast.product_demand_forecast(spark.createDataFrame([], schemas.STAGING)).count() == 0
    assert baskets.product_associations(spark.createDataFrame([], schemas.STAGING)).count() == 0


def test_only_items_with_returns_are_matched(spark, monkeypatch):
    # Made-up lines: customer 1 returns a mug, nobody returns a lamp.
    lines = returns.sold_and_returned(raw_frame(spark, [
        ("S", "1", "M1", "MUG", "3", "2025-01-01 10:00:00", "2.5", "1", "UK"),
        ("S", "1", "L1", "LAMP", "1", "2025-01-01 10:00:00", "10", "1", "UK"),
        ("S", "2", "M1", "MUG", "1", "2025-01-02 10:00:00", "2.5", "2", "UK"),
        ("S", "C3", "M1", "MUG", "-2", "2025-01-03 10:00:00", "2.5", "1", "UK"),
    ]))
    summed, plain = [], returns.over_earlier_rows
    monkeypatch.setattr(returns, "over_earlier_rows", lambda df, *rest: summed.append(df) or plain(df, *rest))
    assert [(r.sale_invoice_no, r.units) for r in returns.match_returns(lines).collect()] == [("1", 2)]
    assert {(r.customer_id, r.stock_code) for r in summed[0].collect()} == {(1, "M1")}


def test_sales_without_returns_are_never_stored(spark, monkeypatch):
    # Made-up lines: the mug comes back, the lamp does not.
    lines = returns.sold_and_returned(raw_frame(spark, [
        ("S", "1", "M1", "MUG", "3", "2025-01-01 10:00:00", "2.5", "1", "UK"),
        ("S", "1", "L1", "LAMP", "1", "2025-01-01 10:00:00", "10", "1", "UK"),
        ("S", "C2", "M1", "MUG", "-2", "2025-01-03 10:00:00", "2.5", "1", "UK"),
    ]))
    stored, plain = [], returns.materialize
    monkeypatch.setattr(returns, "materialize", lambda df: stored.append(df) or plain(df))
    assert returns.match_returns(lines).count() == 1
    assert {r.stock_code for df in stored for r in df.collect()} == {"M1"}
