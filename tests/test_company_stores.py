"""Tables loaded from a store per company, on made-up stores."""

import pytest

from procura.sources import schemas
from procura.sources.stores import STORE_TABLES, MissingStoreError, load_company_stores
from procura.sources.tables import UnknownCompanyError


@pytest.fixture
def companies(spark):
    return spark.createDataFrame([("100", None, "Old", None, 1), ("200", None, "New", None, 1), ("300", None, "Gone", None, 1)],
                                 schemas.COMPANIES)


@pytest.fixture
def stores(spark, tmp_path):
    for database in ("Old", "New"):
        for table in STORE_TABLES:
            spark.createDataFrame([], schemas.SCHEMAS[table]).drop("company_code").write.parquet(f"{tmp_path}/{database}/{table}.parquet")
    rows = spark.createDataFrame([("60", "A", "x"), (" 60", None, "y")], "journal string, abbreviation string, name string")
    rows.write.mode("overwrite").parquet(f"{tmp_path}/Old/journals.parquet")
    rows.selectExpr("journal", "abbreviation", "name", "'W' AS type", "7 AS branch").write.mode("overwrite").parquet(
        f"{tmp_path}/New/journals.parquet")
    return str(tmp_path)


def test_stores_with_different_columns_become_one_table(spark, companies, stores, tmp_path):
    report = load_company_stores(companies, stores, f"{tmp_path}/all", ["100", "200"]).collect()
    assert len(report) == 2 * len(STORE_TABLES)
    assert {(r.company_code, r.loaded, *r.missing, *r.extra) for r in report if r.table_name == "journals"} == {
        ("100", 2, "type"), ("200", 2, "branch")}
    loaded = spark.read.parquet(f"{tmp_path}/all/journals").selectExpr("string(company_code)", "journal", "type", "branch").collect()
    assert {tuple(r) for r in loaded} == {("100", "60", None, None), ("100", " 60", None, None), ("200", "60", "W", 7), ("200", " 60", "W", 7)}


def test_missing_stores_and_unknown_codes_fail_before_anything_is_written(companies, stores, tmp_path):
    with pytest.raises(MissingStoreError, match="300"):
        load_company_stores(companies, stores, f"{tmp_path}/all")
    with pytest.raises(UnknownCompanyError, match="999"):
        load_company_stores(companies, stores, f"{tmp_path}/all", ["100", "999"])
    assert not (tmp_path / "all").exists()
