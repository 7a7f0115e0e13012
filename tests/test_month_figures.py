"""Month figures from deliveries in any order and any batches, against a plain recomputation."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.schemas import ERP_SCHEMA, LINK_SCHEMA, WEB_DATA, WEB_SCHEMA
from cuvee.streaming.month_figures import DELIVERY_SCHEMA, read_figures, run_on_delivery
from tests.conftest import web_row

MONTHS = ("2024-01", "2024-02")
KINDS = ("erp", "link", "web")


def made_up_deliveries(seed: int):
    """Rows of each kind by delivery, with nulls, repeated keys and rows that displace earlier ones."""
    made = random.Random(seed)
    deliveries, rows = [], {kind: [] for kind in KINDS}
    for number in range(18):
        kind, month = KINDS[number % 3], MONTHS[number // 3 % 2]
        landed = datetime(2024, 3, 1) + timedelta(days=made.randrange(6))
        deliveries.append((number, month, kind, landed))
        for _ in range(made.choice([0, 5, 12])):
            # File ids run against the landing order now and then.
            at = (made.randrange(4), made.randrange(10**6))
            product, sku = made.choice([None, *range(9)]), made.choice([None, *(f"s{i}" for i in range(9))])
            if kind == "erp":
                row = (*at, product, 1, made.choice([10.0, 10.0, 12.5, 400.0, None, float("nan")]), 1, "instock")
            elif kind == "link":
                row = (*at, product, sku)
            else:
                row = web_row(*at, sku, made.choice(["product", "product", "attachment"]), "Wine", made.choice([None, 0, 3, 7]))
            rows[kind].append((*row, number))
    return deliveries, rows


def first_rows(rows, key):
    kept = {}
    for row in sorted(rows, key=lambda r: r[:2]):
        kept.setdefault(row[key], row)
    return kept


def plain_figures(deliveries, rows):
    sku, title, kind_at, units = (2 + WEB_DATA.index(c) for c in ("sku", "post_title", "post_type", "total_sales"))
    result = {}
    for month in MONTHS:
        of_month = [d for d in deliveries if d[1] == month]
        before = None
        for time in sorted({d[3] for d in of_month}):
            landed = {d[0] for d in of_month if d[3] <= time}
            if {d[2] for d in of_month if d[3] <= time} != set(KINDS):
                continue
            here = {kind: [r for r in rows[kind] if r[-1] in landed] for kind in KINDS}
            erp = first_rows([r for r in here["erp"] if None not in r and r[4] == r[4]], 2)
            link = first_rows([r for r in here["link"] if r[2] is not None], 2)
            web = first_rows([r for r in here["web"] if r[sku] and r[kind_at] == "product"], sku)
            joined = {}
            for product, row in erp.items():
                found = web.get(link[product][3]) if product in link else None
                if found:
                    joined[product] = (found[sku], found[title], row[4], found[units])
            prices = [r[2] for r in joined.values()]
            spread = len(set(prices)) > 1
            premium = sum(round((p - mean(prices)) / stdev(prices), 9) > 2 for p in prices) if spread else 0
            changed = sum(joined.get(p) != (before or {}).get(p) for p in {*joined, *(before or {})})
            total = round(sum(r[2] * r[3] for r in joined.values() if r[3]), 2)
            result[month, time] = (len(joined), total, premium, changed)
            before = joined
    return result


@pytest.mark.parametrize("seed", range(2))
def test_figures_match_a_plain_recomputation(spark, scratch, seed):
    deliveries, rows = made_up_deliveries(seed)
    schemas = {"erp": ERP_SCHEMA, "link": LINK_SCHEMA, "web": WEB_SCHEMA}
    exports = {kind: spark.createDataFrame(rows[kind], T.StructType([*schemas[kind].fields, T.StructField("delivery_id", T.LongType())]))
               for kind in KINDS}
    shuffled = random.Random(seed).sample(deliveries, len(deliveries))
    # Two runs from one checkpoint: the second resumes with what has arrived since.
    for part in (shuffled[:11], shuffled[11:]):
        spark.createDataFrame(part, DELIVERY_SCHEMA).repartition(1).write.mode("append").parquet(f"{scratch}/inbox")
        run_on_delivery(spark, f"{scratch}/inbox", exports, f"{scratch}/months", f"{scratch}/checkpoint", files_per_trigger=1)
    figures = read_figures(spark, f"{scratch}/months")
    assert {tuple(r)[:2]: tuple(r)[2:] for r in figures.collect()} == plain_figures(deliveries, rows)
    # Finished deliveries are not repeated.
    stored = spark.read.parquet(f"{scratch}/months/landings")
    assert stored.count() == stored.select("delivery_id").distinct().count() == len(deliveries)
    assert stored.agg(F.max("batch_id")).first()[0] == 1
