"""Physical plans: aggregates sit below joins where the design says so, and no Python runs."""

from __future__ import annotations

from millwright.plans import machines, production


def _tree(df) -> list[tuple[int, str]]:
    """(depth, node text) of the executed plan, outermost first."""
    text = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    out = []
    for line in text.splitlines():
        stripped = line.lstrip(" :+-")
        out.append((len(line) - len(stripped), stripped))
    return out


def _ancestors(tree, index):
    depth = tree[index][0]
    found = []
    for d, node in reversed(tree[:index]):
        if d < depth:
            found.append(node)
            depth = d
    return found


def test_risk_pairing_aggregates_before_the_join(spark, small_dir):
    df = machines.run_machine_risk_class(spark, small_dir)
    df.collect()
    tree = _tree(df)
    scans = [i for i, (_, node) in enumerate(tree) if node.startswith(("FileScan", "Scan parquet"))]
    assert len(scans) == 2
    for i in scans:
        chain = _ancestors(tree, i)
        first_join = next(k for k, n in enumerate(chain) if "Join" in n)
        assert any("HashAggregate" in n for n in chain[:first_join]), chain


def test_scrap_by_product_joins_per_order_totals(spark, small_dir):
    df = production.run_scrap_by_product(spark, small_dir)
    df.collect()
    tree = _tree(df)
    logs = next(i for i, (_, n) in enumerate(tree) if "production_logs" in n)
    chain = _ancestors(tree, logs)
    first_join = next(k for k, n in enumerate(chain) if "Join" in n)
    assert any("HashAggregate" in n for n in chain[:first_join])
    assert all("EvalPython" not in n for _, n in tree)
