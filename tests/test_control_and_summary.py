"""Control-table selection, load summaries and complex-column export helpers."""

from __future__ import annotations

from tidemark.operators import loads
from tidemark.sources.warehouse import stringify_complex

CONTROL = (
    "src_sys_cd string, load_group string, project string, table_name string, is_active string, "
    "script_path string, optimize_flag string, vacuum_flag string"
)


def test_select_control_rows(spark):
    # Made-up control entries for the test.
    control = spark.createDataFrame(
        [
            ("retail", "2", "p", "t1", "Y", "/s/t1", "true", "TRUE"),
            ("retail", "2", "p", "t2", "N", "/s/t2", "true", "TRUE"),
            ("retail", "2", "p", "t3", "Y", None, "true", "TRUE"),
            ("retail", "2", "p", "t4", "Y", "  ", "true", "TRUE"),
            ("retail", "3", "p", "t5", "Y", "/s/t5", "true", "TRUE"),
            ("retail", "2", "p", "t6", "Y", "/s/t6", "false", "true"),
            ("cards", "2", "p", "t7", "Y", "/s/t7", "true", "TRUE"),
            ("retail", "2", "p", "t8", None, "/s/t8", "true", "TRUE"),
            ("retail", "2", "p", "t9", "Y", "null", "true", "TRUE"),
        ],
        CONTROL,
    )
    def names(df):
        return sorted(r["table_name"] for r in df.collect())

    assert names(loads.select_control_rows(control, "retail", "2", "p")) == ["t1", "t6"]
    assert names(loads.select_control_rows(control, "retail", "2", "p", tables=["t6"])) == ["t6"]
    assert names(loads.select_control_rows(control, "retail", "2", "p", job_type="optimize")) == ["t1"]


def test_load_summary(spark):
    results = spark.createDataFrame(
        [("a", "success"), ("b", "failed"), ("c", None), ("b", "failed")], "table_name string, status string"
    )
    row = loads.load_summary(results).collect()[0]
    assert (row["tables"], row["succeeded"], row["failed"], row["failed_tables"]) == (4, 1, 3, ["b", "c"])


def test_stringify_complex(spark):
    df = spark.createDataFrame([(1, [1, 2], {"k": 1})], "id int, a array<int>, m map<string,int>")
    row = stringify_complex(df).collect()[0]
    assert (row["id"], row["a"], row["m"]) == (1, "[1,2]", '{"k":1}')
