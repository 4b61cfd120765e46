"""A warehouse loaded from raw files made up for the test, and facts repaired once their keys are known."""

from datetime import date, datetime
from decimal import Decimal

from lapsehouse.plans.facts import fact_rows, repair_orphan_facts, resolve_lapses
from lapsehouse.plans.first_load import load_from_files
from lapsehouse.runs import SCHEDULED_RUN
from lapsehouse.schemas import CLIENT_DIM, LAPSE_RECORDS, PRODUCT_DIM
from lapsehouse.sources.files import scan_lines
from lapsehouse.sources.warehouse import Warehouse


def _lapse(i, client, code, day=date(2025, 3, 1)):
    return (client, code, day, f"POL{i}", Decimal("10.00"), "Lapsed", "f", i, datetime(2025, 3, 2))


def test_load_from_files(spark, tmp_path):
    files = {
        "c1.csv": 'client_id,name,income,province\n1,"Able, Ann",100,A\n2,Ben,200,A\n,No Id,5,A\n3,too,many,fields,here\n',
        "c2.csv": "Province,Client ID,Name,Income\nB,1,Ann Able,300\nA,3,Cy,\n",
        "p1.txt": "--- export ---\nprod_1|Gap|T1|Active\nPROD_2|ragged\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    lines = scan_lines(spark, f"{tmp_path}/p1.txt").orderBy("line_no").collect()
    assert [tuple(r) for r in lines] == [("p1.txt", i + 1, x) for i, x in enumerate(files["p1.txt"].splitlines())]

    lapses = [_lapse(1, "1", " prod_1"), _lapse(1, "1", " prod_1"), _lapse(2, "3", "PROD_1"), _lapse(3, "9", "PROD_1"),
              _lapse(4, "1", "PROD_2"), _lapse(5, "1", "PROD_1", date(2023, 1, 1))]
    wh = Warehouse(spark, str(tmp_path / "wh"))
    view = load_from_files(
        wh, scan_lines(spark, f"{tmp_path}/c*.csv"), scan_lines(spark, f"{tmp_path}/p*.txt"), spark.createDataFrame(lapses, LAPSE_RECORDS)
    )
    rows = view.select("policy_id", "client_name", "income", "province", "income_imputed", "product_code").collect()
    ann = ("POL1", "Ann Able", Decimal("300.00"), "B", False, "PROD_1")
    assert sorted(map(tuple, rows)) == [ann, ann, ("POL2", "Cy", Decimal("250.00"), "A", True, "PROD_1")]
    assert wh.read("fct_lapses").count() == 6
    assert [r.line_no for r in wh.read("rejected_client_csv_lines").collect()] == [5]
    assert [r.name for r in wh.read("rejected_clients_without_id").collect()] == ["No Id"]


def test_repair_fills_only_missing_keys(spark, tmp_path):
    clients = spark.createDataFrame([(7, "1", "Ann", None, "A", False), (8, "2", "Ben", None, "A", False)], CLIENT_DIM)
    products = spark.createDataFrame([(5, "PROD_1", "Gap", "T1", True)], PRODUCT_DIM)
    lapses = spark.createDataFrame(
        [_lapse(1, "1", "PROD_1"), _lapse(2, "2", "prod_1"), _lapse(2, "2", "prod_1"), _lapse(3, "9", "PROD_1"), _lapse(4, None, None)],
        LAPSE_RECORDS,
    )
    wh = Warehouse(spark, str(tmp_path / "wh"))
    old = resolve_lapses(lapses, clients.filter("client_id = '1'"), products.limit(0))
    facts = wh.replace(fact_rows(old, SCHEDULED_RUN, "source_file", "row_index"), "fct_lapses")
    rows = repair_orphan_facts(wh, facts, lapses, clients, products).orderBy("row_index").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (1, 7, 5, ["product_key"], 1), (2, 8, 5, ["client_key", "product_key"], 2), (3, None, 5, ["product_key"], 1),
    ]
    repaired = wh.read_version("fct_lapses_repaired", SCHEDULED_RUN.run_id)
    unchanged = ["lapse_id", "policy_id", "loaded_at", "row_index"]
    assert sorted(repaired.select(unchanged).collect()) == sorted(facts.select(unchanged).collect())
    again = repair_orphan_facts(Warehouse(spark, str(tmp_path / "again")), repaired.drop("filled"), lapses, clients, products)
    assert again.count() == 0
