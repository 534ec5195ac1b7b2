"""Physical plan checks: pushdown, pruning and no Python in the sales path."""

from strata.operators import sales as S
from strata.operators.audit import constraint_violations
from strata.plans.common import sources


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_and_pruning_reach_the_scan(spark, small_dir):
    t = {n: spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("order_items", "shop_orders", "products", "customers")}
    df = S.sales_by_day(S.silver_sales(t["order_items"], t["shop_orders"], t["products"], t["customers"]))
    plan = plan_of(df)
    assert "EqualTo(status,concluido)" in plan
    assert "ReadSchema: struct<customer_id:bigint>" in plan   # customers pruned to the key
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def below(plan, node):
    """The parts of a printed plan that feed the nodes whose line holds ``node``."""
    lines = plan.splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    for i in (i for i, line in enumerate(lines) if node in line):
        end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
        yield "\n".join(lines[i + 1:end])


def test_product_texts_are_not_shuffled_with_order_lines(spark, small_dir):
    sales = S.silver_sales(*sources(spark, small_dir, "order_items", "shop_orders", "products", "customers"))
    plan = sales._jdf.queryExecution().optimizedPlan().toString()
    assert "category" not in list(below(plan, "Join Inner"))[1]


def test_rows_are_written_out_after_the_joins_of_the_constraint_check(spark, small_dir):
    names = {"customers": "customers", "products": "products", "orders": "shop_orders", "order_items": "order_items"}
    broken = constraint_violations(dict(zip(names, sources(spark, small_dir, *names.values()))))
    feeding = list(below(broken._jdf.queryExecution().optimizedPlan().toString(), "Join LeftAnti"))
    assert len(feeding) == 3 and not any("to_json" in p.lower() or "structstojson" in p.lower() for p in feeding)


def test_a_published_table_has_as_many_files_as_its_source_needs(spark, small_dir):
    from strata.plans.lifecycle import run_path_table_scan
    assert len(run_path_table_scan(spark, small_dir).inputFiles()) == sources(spark, small_dir, "order_items")[0].rdd.getNumPartitions()
