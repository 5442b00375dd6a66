from regtidy.operators import merge as M
from regtidy.operators.reshape import remap_rows, stitch_by_row_id, trim_blank


def test_trim_blank_checks_every_row(spark):
    # A trailing column that is blank in its first rows but filled later must stay.
    rows = [(1, "a", None, ""), (2, "b", None, ""), (3, None, None, ""), (4, "", "late", ""), (5, None, None, ""), (6, "", None, None)]
    df = spark.createDataFrame(rows, "pos long, x string, y string, z string")
    out = trim_blank(df, "pos")
    assert out.columns == ["pos", "x", "y"]
    assert sorted(r.pos for r in out.collect()) == [1, 2, 3, 4]
    blank = spark.createDataFrame([(1, None), (2, "")], "pos long, x string")
    assert trim_blank(blank, "pos").count() == 0


def test_remap_and_stitch(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "pos long, v string")
    mapping = spark.createDataFrame([(3, 1), (1, 2), (None, 3)], "old_pos long, new_pos long")
    got = {r.pos: r.v for r in remap_rows(df, "pos", mapping).collect()}
    assert got == {1: "c", 2: "a", 3: None}
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id long, a string")
    b = spark.createDataFrame([(2, 20), (1, 10)], "id long, b int")
    assert sorted(tuple(r) for r in stitch_by_row_id([a, b], "id").collect()) == [(1, "x", 10), (2, "y", 20)]


def test_column_groups_are_not_gathered_in_the_driver(spark, capsys):
    parts = [spark.range(3).selectExpr("id", f"id * {i} AS c{i}") for i in range(3)]
    stitch_by_row_id(parts, "id").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_nested_conflict_cells(spark):
    # Made-up parent/local/remote versions of one row.
    p = spark.createDataFrame([(1, 70, 1)], "id long, kg int, ordem long")
    l = spark.createDataFrame([(1, 72, 1)], "id long, kg int, ordem long")
    r = spark.createDataFrame([(1, 71, 1)], "id long, kg int, ordem long")
    cell = M.nested_conflict_cells(p, l, r, ["id"], "ordem").first().cell
    assert (cell.before, cell.ours, cell.theirs) == ("70", "72", "71")


def test_catalog_table_pairs(spark, scratch_dir):
    from regtidy.operators.table_sets import catalog_pairs, diff_table_pairs

    for db in ("regtidy_old", "regtidy_new"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    # Made-up versions of two small tables in two databases.
    old = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "id long, v string, ordem long")
    new = spark.createDataFrame([(1, "a", 1), (3, "c", 2)], "id long, v string, ordem long")
    for db, df in (("regtidy_old", old), ("regtidy_new", new)):
        for t in ("cadastro_x", "outra"):
            df.write.mode("overwrite").parquet(f"{scratch_dir}/{db}_{t}")
            spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{t} USING parquet LOCATION '{scratch_dir}/{db}_{t}'")
    pairs = catalog_pairs(spark, "regtidy_old", "regtidy_new", "cadastro_*")
    assert pairs == ["regtidy_old.cadastro_x:regtidy_new.cadastro_x"]
    row = diff_table_pairs(spark.table, pairs, ["id"], "ordem").first()
    assert (row.n_insert, row.n_delete, row.n_update, row.n_same) == (1, 1, 0, 1)


def test_column_properties_compared(spark):
    from pyspark.sql import functions as F

    from regtidy.operators.compare import property_changes

    a = spark.createDataFrame([(1, "x")], "id long, v string")
    b = spark.createDataFrame([(1, "x")], "id int, v string").select(
        F.col("id").alias("id", metadata={"primary_key": True}), "v")
    got = {(r.coluna, r.propriedade): (r.l_valor, r.r_valor) for r in property_changes(spark, a, b).collect()}
    assert got == {("id", "tipo"): ("bigint", "int"), ("id", "primary_key"): (None, "True")}
