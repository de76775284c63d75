"""Text feeds: a typed table written as CSV and read back by contract is unchanged."""

from __future__ import annotations

from millwright.operators.cleaning import clean_table
from millwright.sources.csv import read_raw_csv, write_processed_csv
from millwright.sources.tables import CONTRACTS, read_table


def test_csv_round_trip(spark, small_dir, tmp_path):
    for name in ["machines", "maintenance_logs", "purchase_orders"]:
        contract = CONTRACTS[name]
        typed = read_table(spark, small_dir, name, with_input_order=True)
        expected = clean_table(typed, contract)
        path = str(tmp_path / name)
        write_processed_csv(expected, path)
        back = clean_table(read_raw_csv(spark, path, contract), contract)
        assert back.columns == expected.columns
        assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_plans_have_no_python_udfs(spark, small_dir):
    from millwright.plans import customers, machines, procurement

    for df in [
        machines.run_predictive_maintenance_risk(spark, small_dir),
        procurement.run_purchase_spend_quartiles(spark, small_dir),
        customers.run_customer_shipment_timeline(spark, small_dir),
    ]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan
