import pytest
from pyspark.sql import functions as F

from regtidy.plans import profiling as P
from tests.oracle import assert_same, duck_rows, sql_text

RAW = ["ficha_raw", "dominio_valores", "mapa_escapes"]


@pytest.mark.parametrize("job,sql", [
    (P.profile_values, "raw_value_counts.sql"),
    (P.repeated_patient_ids, "repeated_patient_ids.sql"),
    (P.dedupe_repeated_rows, "distinct_raw_rows.sql"),
    (P.audit_domains, "out_of_domain_values.sql"),
], ids=["profile_values", "repeated_patient_ids", "dedupe", "audit_domains"])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), sql_text(sql), mid_dir, RAW)


def test_profile_laws(spark, mid_dir):
    n = spark.read.parquet(f"{mid_dir}/ficha_raw.parquet").count()
    for job in (P.profile_values, P.profile_clean_values):
        sums = {r.coluna: r.s for r in job(spark, mid_dir).groupBy("coluna").agg(F.sum("n").alias("s")).collect()}
        assert set(sums.values()) == {n}
    audit = P.audit_cleaning(spark, mid_dir).collect()
    assert len(audit) == 16
    for r in audit:
        assert r.n_linhas == n and r.n_iguais + r.n_vazio + r.n_nulo + r.n_alterados == n and r.n_alterados >= 0
    flags = P.profile_clean_values(spark, mid_dir).filter(F.col("coluna") == "obito")
    assert {r.valor for r in flags.collect()} <= {"1", "0", None}


def test_number_rows_stable_and_complete(spark, mid_dir):
    df = P.number_rows(spark, mid_dir)
    ids = [r.linha_id for r in df.select("linha_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    first = {r.linha_id: r.updated_at for r in df.select("linha_id", "updated_at").collect()}
    second = {r.linha_id: r.updated_at for r in df.select("linha_id", "updated_at").collect()}
    assert first == second


def test_latest_per_patient(spark, mid_dir):
    got = {r.id_paciente: r.updated_at for r in P.latest_registration_per_patient(spark, mid_dir).collect()}
    _, rows = duck_rows("SELECT id_paciente, max(updated_at) FROM ficha_raw WHERE id_paciente IS NOT NULL "
                        "AND id_paciente <> '00000000000000000000000000000000' GROUP BY 1", mid_dir, ["ficha_raw"])
    assert got == {k: v for k, v in rows}


def test_approx_profiles_within_bounds(spark, mid_dir):
    _, exact = duck_rows("SELECT coluna, count(valor) FROM (" + sql_text("raw_value_counts.sql").split("--", 1)[1].split("\n", 1)[1]
                         + ") GROUP BY 1", mid_dir, ["ficha_raw"])
    est = {r.coluna: r.n_distintos for r in P.profile_values_approx(spark, mid_dir).collect()}
    for col, n in exact:
        assert abs(est[col] - n) <= 0.05 * n, col
    cols, shares = duck_rows(sql_text("raw_value_counts.sql"), mid_dir, ["ficha_raw"])
    total = spark.read.parquet(f"{mid_dir}/ficha_raw.parquet").count()
    got = {(r.coluna, r.valor): r.parcela for r in P.frequent_values_approx(spark, mid_dir).collect()}
    for c, v, n in shares:
        share = n / total
        if share >= 0.01:
            assert abs(got[(c, v)] - share) <= 0.001
        if share < 0.009:
            assert (c, v) not in got
