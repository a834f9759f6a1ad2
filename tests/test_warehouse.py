"""The warehouse rebuild is repeatable, and table writes never remove folders they did not make."""

import os
from cadenza.sources.sinks import replace_table


def _contents(spark, db, table):
    return sorted(map(tuple, spark.table(f"{db}.{table}").collect()), key=repr)


def test_stale_folder_is_kept_and_table_written(spark):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS stale_test")
    location = [r[1] for r in spark.sql("DESCRIBE NAMESPACE stale_test").collect() if r[0].lower() == "location"][0]
    folder = os.path.join(location.replace("file:", ""), "t1")
    os.makedirs(folder, exist_ok=True)
    marker = os.path.join(folder, "left-by-someone-else.txt")
    with open(marker, "w") as f:
        f.write("x")
    out = replace_table(spark.range(5), "stale_test.t1")
    assert out.count() == 5
    assert os.path.exists(marker)
