"""Named jobs over a data folder's ``documents``: each applies one operator to every whole text.

``documents`` has doc_id, text and further columns that are ignored; a null text
counts as empty, and repeated rows are reported as often as they occur.
Tokenizer files are taken from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import byte_pairs, chat, imatch, line_rules, packing, quality_model, secret_scan, simhash, token_counts, whitening
from carelens.session import fresh_path
from carelens.sources.sinks import write_and_reload
from carelens.sources.tables import table_path

#: Scores from here on count as good text.
GOOD_FROM = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def short_batches(spark: SparkSession) -> None:
    """Hands Python workers fewer documents at a time than Spark's default of 10,000: texts can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    short_batches(spark)
    return spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")


def byte_pair_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes each text to byte-level BPE ids and decodes these, with digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = _documents(spark, data_dir).select("doc_id", byte_pairs.encode_text(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def secrets_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each text holds credentials, with counts of the kinds told by their form alone."""
    by_form = ("assign", "access", "hex")
    spans = _documents(spark, data_dir).select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return spans.select(
        "doc_id",
        *map(count, by_form),
        F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(*by_form))), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Formats conversations, a row per turn, and sums up what is read back from the formatted text."""
    records = chat.canonical_turns(chat.gather_messages(turns))
    formatted = records.select("conv_id", chat.format_turns(F.col("turns")).alias("chat")).select("conv_id", "chat.*")
    back = formatted.select(
        "conv_id",
        "formatted",
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the line rules find in each document and whether it is kept."""
    report = line_rules.quality_report(F.col("text")).alias("report")
    return _documents(spark, data_dir).select("doc_id", report).select("doc_id", "report.*").drop("clean_text")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by SimHash of three-word shingles."""
    found = simhash.near_copies(_documents(spark, data_dir), shingle=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels are kept for measuring the model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_quality(spark: SparkSession, documents: DataFrame, data_dir: str) -> quality_model.QualityModel:
    """The quality model of ``documents``, learnt from the labels that aren't held out."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out(F.col("doc_id")))
    return quality_model.train(documents, labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score and whether it counts as good text."""
    documents = _documents(spark, data_dir)
    model = learn_quality(spark, documents, data_dir)
    scored = documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_model.quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """I-Match fingerprints of each text and of an edited one, and how alike they are.

    The edited text has its last third replaced by the start of the next document
    in descending order of ids, so the likeness shows how well a fingerprint
    stands a large edit, and the likeness to the next document how well it tells
    texts apart.
    """
    documents = _documents(spark, data_dir).withColumn("text", F.coalesce("text", F.lit("")))
    lexicon = imatch.build_lexicon(documents)
    printed = documents.withColumn("print", imatch.fingerprint(F.col("text"), lexicon))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    paired = imatch.with_following(printed, "doc_id", ["text", "print"], ranges)
    third = F.expr("char_length(text) div 3").cast("int")
    edited = F.concat(F.left("text", F.char_length("text") - third), F.left("next_text", third))
    both = paired.withColumn("edited", edited).withColumn("edited_print", imatch.fingerprint(F.col("edited"), lexicon))
    return both.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        imatch.as_text(F.col("print")).alias("fingerprint"),
        imatch.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        imatch.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        imatch.likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def whitened_vectors(rows: DataFrame, components: int = 16) -> DataFrame:
    """The whitened components of usable whole-number vectors (vec_id, x), a row for each component.

    ``deviation`` is a vector's squared distance from the mean, times the squared
    number of fitted vectors, exact; a value beyond the range of a long is an error.
    """
    model = whitening.fit_whitening(rows, "x", components)
    if model is None or not len(model.values):
        schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return rows.sparkSession.createDataFrame([], f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, {schema}")
    n, shares = F.lit(model.n).cast("long"), F.lit((model.values / model.total).tolist())
    apart = F.zip_with("x", F.lit(model.sums.tolist()), lambda x, s: (n * x - s) * (n * x - s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, square: total + square)
    each = rows.select("vec_id", deviation.alias("deviation"), F.posexplode(whitening.whitened(F.col("x"), model)).alias("at", "whitened"))
    return each.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of each text in bytes and tokens, and whether it is over 2048 tokens."""
    count = token_counts.token_count(F.col("text"), tokenizer_file("word_bpe_49k.json"))
    counted = _documents(spark, data_dir).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count.alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > packing.SEQUENCE_LENGTH)


def pack_documents(documents: DataFrame) -> DataFrame:
    """Cuts and packs tokenised documents into sequences of 2048 tokens; a row per piece."""
    pieces = packing.token_pieces(F.col("text"), tokenizer_file("word_bpe_49k.json"))
    cut = documents.select("doc_id", F.explode(pieces).alias("cut")).select(
        "doc_id",
        "cut.piece",
        "cut.start",
        F.expr("length(cut.ids) div 4").alias("length"),
        F.crc32("cut.ids").alias("ids_crc32"),
    )
    return packing.pack(write_and_reload(cut, fresh_path(documents.sparkSession, "token_pieces")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the packed sequences."""
    return pack_documents(_documents(spark, data_dir))
