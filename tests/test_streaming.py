import os
import shutil

from pyspark.sql import functions as F

from regtidy.plans import cleaning, profiling
from regtidy.streaming import cleaning as SC
from regtidy.streaming import profiles as SP
from tests.oracle import norm
from collections import Counter


def _ms(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def _split_source(spark, mid_dir, scratch, parts):
    """Copy the raw forms into ``parts`` files of a fresh source folder; returns (folder, files)."""
    src = spark.read.parquet(f"{mid_dir}/ficha_raw.parquet")
    staged = f"{scratch}/staged"
    src.repartition(parts).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return staged, files


def _copy_rules(mid_dir, scratch):
    for t in ("dominio_valores", "mapa_escapes"):
        shutil.copy(f"{mid_dir}/{t}.parquet", f"{scratch}/{t}.parquet")


def test_clean_stream_survives_restarts(spark, mid_dir, scratch_dir):
    staged, files = _split_source(spark, mid_dir, scratch_dir, 4)
    _copy_rules(mid_dir, scratch_dir)
    source = f"{scratch_dir}/ficha_raw.parquet"
    os.makedirs(source)
    for f in files[:2]:
        shutil.copy(f"{staged}/{f}", source)
    first = SC.clean_registrations_stream(spark, scratch_dir).count()
    for f in files[2:]:
        shutil.copy(f"{staged}/{f}", source)
    SC.clean_registrations_stream(spark, scratch_dir)
    again = SC.clean_registrations_stream(spark, scratch_dir)  # restart with nothing new
    assert 0 < first < again.count()
    assert _ms(again) == _ms(cleaning.cleaned_forms(spark, scratch_dir))


def test_profile_stream_survives_restarts(spark, mid_dir, scratch_dir):
    staged, files = _split_source(spark, mid_dir, scratch_dir, 5)
    source = f"{scratch_dir}/ficha_raw.parquet"
    os.makedirs(source)
    shutil.copy(f"{staged}/{files[0]}", source)
    SP.profile_values_stream(spark, scratch_dir)
    for f in files[1:]:
        shutil.copy(f"{staged}/{f}", source)
    SP.profile_values_stream(spark, scratch_dir)
    got = SP.profile_values_stream(spark, scratch_dir)
    assert _ms(got) == _ms(profiling.profile_values(spark, scratch_dir))


def test_feed_stream_equals_batch(spark, mid_dir, scratch_dir):
    from regtidy.operators.feed import upsert_feed
    from regtidy.sources.registry import read_change_feed, read_registry
    from regtidy.streaming import feed as SF

    shutil.copy(f"{mid_dir}/cadastro_pai.parquet", f"{scratch_dir}/cadastro_pai.parquet")
    msgs = spark.read.parquet(f"{mid_dir}/ficha_alteracoes.parquet")
    staged = f"{scratch_dir}/staged_feed"
    msgs.repartition(3).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    source = f"{scratch_dir}/ficha_alteracoes.parquet"
    os.makedirs(source)
    shutil.copy(f"{staged}/{files[0]}", source)
    SF.apply_change_feed_stream(spark, scratch_dir)
    for f in files[1:]:
        shutil.copy(f"{staged}/{f}", source)
    SF.apply_change_feed_stream(spark, scratch_dir)
    got = SF.apply_change_feed_stream(spark, scratch_dir)
    want = upsert_feed(read_registry(spark, mid_dir, "pai"), read_change_feed(spark, mid_dir), "id_paciente", "ordem")
    assert _ms(got) == _ms(want)


def test_a_batch_writes_only_the_ids_it_touches(spark, mid_dir, scratch_dir):
    from regtidy.sources.registry import read_registry
    from regtidy.streaming import feed as SF
    from regtidy.streaming.common import stream_folders

    shutil.copy(f"{mid_dir}/cadastro_pai.parquet", f"{scratch_dir}/cadastro_pai.parquet")
    parent = read_registry(spark, mid_dir, "pai")
    changed, deleted = (r[0] for r in parent.where("id_paciente is not null").groupBy("id_paciente").count().where("count = 1").limit(2).collect())
    source = f"{scratch_dir}/ficha_alteracoes.parquet"
    columns = "seq long, id_paciente string, acao string, alterado_em timestamp_ntz, recebido_em timestamp_ntz, " \
              "origem string, valores array<struct<coluna:string,valor:string>>"

    def deliver(seq, who, action, values):
        row = spark.createDataFrame([(seq, who, action, None, None, None, values)], columns)
        row.withColumn("alterado_em", F.expr("timestamp_ntz'2024-05-01 00:00:00'")).coalesce(1).write.mode("append").parquet(source)
        return SF.apply_change_feed_stream(spark, scratch_dir)

    deliver(1, changed, "update", [("sexo", "x")])
    got = deliver(2, deleted, "delete", None)
    written = spark.read.parquet(f"{stream_folders(spark, 'apply_change_feed_stream', source)[1]}/registry")
    assert {(r.batch, r.id_paciente, r.present) for r in written.collect()} == {(0, changed, True), (0, changed, False), (1, deleted, False)}
    assert got.count() == parent.count() - 1
    assert [r.sexo for r in got.where(F.col("id_paciente") == changed).collect()] == ["x"]


def test_delivery_stream_equals_batch(spark, mid_dir, scratch_dir):
    from regtidy.plans import ingest
    from regtidy.streaming import deliveries as SD

    files_df = spark.read.parquet(f"{mid_dir}/remessa_arquivos.parquet")
    staged = f"{scratch_dir}/staged_deliveries"
    # Every file twice, split over batches, to check that a file id is read once.
    files_df.unionByName(files_df).repartition(3).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    source = f"{scratch_dir}/remessa_arquivos.parquet"
    os.makedirs(source)
    shutil.copy(f"{staged}/{files[0]}", source)
    SD.ingest_deliveries_stream(spark, scratch_dir)
    for f in files[1:]:
        shutil.copy(f"{staged}/{f}", source)
    got = SD.ingest_deliveries_stream(spark, scratch_dir)
    assert _ms(got) == _ms(ingest.ingest_deliveries(spark, mid_dir))
