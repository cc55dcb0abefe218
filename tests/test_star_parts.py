"""The star schema builds only the parts that a query reads, and follows new deliveries."""

import shutil

from strata.plans import checks, gold


def test_a_check_needs_only_its_own_table(spark, sf001, tmp_path):
    shutil.copy(f"{sf001}/erp_px_cat_g1v2.parquet", tmp_path)
    assert checks.maintenance_values(spark, str(tmp_path)).count() > 0


def test_a_replaced_table_changes_the_next_result(spark, sf001, tmp_path):
    for table in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101"):
        shutil.copy(f"{sf001}/{table}.parquet", tmp_path)
    before = gold.dim_customers(spark, str(tmp_path)).count()
    fewer = spark.read.parquet(f"{sf001}/crm_cust_info.parquet").where("cst_id % 2 = 0")
    fewer.coalesce(1).write.parquet(str(tmp_path / "new"))
    part = next((tmp_path / "new").glob("part-*.parquet"))
    part.replace(tmp_path / "crm_cust_info.parquet")
    (tmp_path / ".crm_cust_info.parquet.crc").unlink(missing_ok=True)
    assert 0 < gold.dim_customers(spark, str(tmp_path)).count() < before
