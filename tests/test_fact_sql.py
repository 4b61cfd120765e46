"""Fact jobs against SQL that states all their columns but the free choice of ids."""

from collections import Counter

import duckdb
import pytest

from lapsehouse.plans import facts, facts_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [(facts.load_lapse_facts, facts_sql.LOAD_LAPSE_FACTS), (facts.analytical_lapses, facts_sql.ANALYTICAL_LAPSES)],
)
def test_facts_match_sql(spark, data_root, folder, job, sql):
    con = duckdb.connect()
    for name in ("lapse_records", "client_records", "product_lines", "client_dim_state", "product_dim_state"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_root}/{folder}/{name}.parquet')")
    result = con.sql(sql).project("* EXCLUDE (loaded_at)")
    got = job(spark, f"{data_root}/{folder}")
    ids = [r[0] for r in got.select("lapse_id").collect()]
    assert None not in ids and len(set(ids)) == len(ids)
    assert got.drop("lapse_id", "loaded_at").columns == result.columns
    assert Counter(map(tuple, got.drop("lapse_id", "loaded_at").collect())) == Counter(result.fetchall())
