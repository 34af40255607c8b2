"""Text jobs that each apply one operator to a folder of Parquet tables and return per-row results.

The jobs report token ids and modified documents as digests; the operators return them in full.
"""

import itertools
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    col,
    count,
    crc32,
    get,
    lit,
    posexplode,
    sha2,
    size,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from lumaframe.functions.arrays import all_finite, array_literal
from lumaframe.llm.chat import audit_chats, format_chats
from lumaframe.llm.columns import ascii_lower, assign_fold
from lumaframe.llm.decontamination import decontaminate
from lumaframe.llm.embedding_whitening import EmbeddingWhitening
from lumaframe.llm.exact_dedup import find_exact_duplicates
from lumaframe.llm.extraction import extract_main_text
from lumaframe.llm.jaccard import jaccard_join
from lumaframe.llm.language import fit_language_model
from lumaframe.llm.line_dedup import drop_repeated_lines
from lumaframe.llm.mixing import mix_sources, list_sources
from lumaframe.llm.packing import split_documents, pack_pieces
from lumaframe.llm.search import SignatureIndex
from lumaframe.llm.token_files import read_token_files, write_token_files
from lumaframe.llm.tokenizing import TextEncoder
from lumaframe.llm.toxicity import fit_toxicity_model
from lumaframe.runtime import Output, materialize, resolve_output_folder, spread
from lumaframe.sources.tables import table_path

SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source, name))


def equivalent_sql(job: str) -> str:
    """Return a job's independent reference query in DuckDB SQL. Not every job has one."""
    return (resources.files(__package__) / "sql" / f"{job}.sql").read_text()


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language of every document, holding out a fifth of them from training.

    Columns: doc_id, held_out, lang_pred, score, family.
    """
    docs = read_table(spark, source, "documents")
    held_out = assign_fold(5).eqNullSafe(0)
    model = fit_language_model(docs.filter(~held_out))
    predictions = spread(docs.select("doc_id", "text")).withColumn(
        "guess", model.predict()
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("guess.lang").alias("lang_pred"),
        "guess.score",
        "guess.family",
    )


def export_token_ids(
    spark: SparkSession,
    source: str,
    output: Output = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to bit-packed files, then read them back and summarize them.

    Columns: doc_id, start (the token count of all preceding documents), n_tokens, ids_crc32.
    """
    output_dir = resolve_output_folder(spark, output, "token-ids")
    encoder = TextEncoder.from_file("word_bpe_49k.json", end_id=1, folder=tokenizer_dir)
    write_token_files(read_table(spark, source, "documents"), encoder, output_dir)
    stored_tokens = read_token_files(spark, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def link_near_duplicates(
    spark: SparkSession, source: str, count_links: bool = False
) -> DataFrame:
    """Link documents whose three-word shingles have a Jaccard similarity of at least 0.9.

    Columns: doc_id, n_shingles, component_id, is_linked. With ``count_links``, n_links replaces
    is_linked, and the cost is quadratic in the size of a dense cluster of near-duplicates.
    """
    docs = read_table(spark, source, "documents")
    linked = jaccard_join(docs, shingle_words=3, threshold=0.9, count_links=count_links)
    return linked.drop("kept", "row_key")


def find_benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that share a word 10-gram with a benchmark item or contain a shorter item.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (of the item ids, sorted as strings
    and joined by commas), contaminated.
    """
    docs = spread(read_table(spark, source, "documents").select("doc_id", "text"))
    return decontaminate(
        docs, read_table(spark, source, "benchmark"), min_length=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def dedup_documents(spark: SparkSession, source: str) -> DataFrame:
    """Group the texts that differ only in the case of A to Z, and keep the largest id of each.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    docs = read_table(spark, source, "documents")
    return find_exact_duplicates(docs, keep="largest", normalize=ascii_lower)


def score_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training.

    Columns: doc_id, held_out, score, predicted (1 if the score is at least 0.7).
    """
    docs = read_table(spark, source, "documents")
    held_out = assign_fold(3).eqNullSafe(1)
    model = fit_toxicity_model(
        docs, read_table(spark, source, "labels").filter(~held_out)
    )
    texts = spread(docs.select("doc_id", "text"))
    scored = texts.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def dedup_lines(spark: SparkSession, source: str) -> DataFrame:
    """Drop lines of at least 40 characters that appear in five or more documents.

    Columns: doc_id, n_lines, n_dropped, kept_sha256.
    """
    docs = spread(read_table(spark, source, "documents").select("doc_id", "text"))
    return drop_repeated_lines(docs, min_documents=5, min_length=40).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def pack_documents(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few sequences of 2048 tokens as possible.

    Columns, per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    return build_packing_plan(
        spread(read_table(spark, source, "documents")), tokenizer_dir
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the ``pack_documents`` result for an arbitrary DataFrame of documents."""
    return build_packed_pieces(docs, with_ids=False, tokenizer_dir=tokenizer_dir)


def build_packed_pieces(
    docs: DataFrame, with_ids: bool, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``pack_documents`` result for ``docs``, optionally with each piece's ``ids``."""
    encoder = TextEncoder.from_file("byte_bpe_50k.json", end_id=0, folder=tokenizer_dir)
    pieces = split_documents(docs, encoder, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )
    packed = pack_pieces(
        pieces if with_ids else pieces.drop("ids"), SEQUENCE_TOKENS
    ).pieces
    return packed.select(*packed.drop("ids").columns, "ids") if with_ids else packed


def format_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Format every conversation as a transcript, with a loss mask over the assistant's messages.

    Columns: conv_id, segment, n_segments, text, loss_spans.
    """
    return format_chats(read_table(spark, source, "conversations"))


def audit_conversations(
    spark: SparkSession, source: str, more_turns: DataFrame | None = None
) -> DataFrame:
    """Format the conversations plus any ``more_turns``, then parse them back and summarize them.

    Columns: conv_id, n_turns, turns_sha256 (of every turn's role and text), loss_chars and
    loss_sha256 (of the text covered by the loss mask), formatted_chars.
    """
    turns = read_table(spark, source, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    return audit_chats(
        format_chats(turns if more_turns is None else turns.unionByName(more_turns))
    )


def extract_pages(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main article text from every web page.

    Columns: page_id, url, text, n_chars.
    """
    return extract_main_text(spread(read_table(spark, source, "pages")))


def search_documents(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Index all documents and return the top 20 BM25 matches for each benchmark item.

    Columns: item_id, rank (1-based), doc_id, score. The index is written to ``output``.
    """
    docs = spread(read_table(spark, source, "documents").select("doc_id", "text"))
    index = SignatureIndex.build(docs, resolve_output_folder(spark, output, "search"))
    return index.search(
        read_table(spark, source, "benchmark"), top=20, k1_tenths=12, b_percent=25
    )


def mix_documents(spark: SparkSession, source: str) -> DataFrame:
    """Build a corpus mixture of the same total size, with source weights cycling through 5, 2, 1.

    Upsampling is capped at three epochs. Columns: doc_id, size (in words), source_size, target
    (for the document's source), taken (the document's words in the mixture, including repeats).
    """
    docs = read_table(spark, source, "documents").select("doc_id", "source", "text")
    weights = dict(zip(list_sources(docs), itertools.cycle(SOURCE_WEIGHTS)))
    return mix_sources(spread(docs), weights, max_epochs=3).documents.drop("source")


def whiten_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Quantize embeddings and whiten them using the distinct vectors' top 16 principal components.

    Each entry ``c`` becomes ``x = floor(64 c) + 1000000``. Rows without a valid vector are dropped.
    Columns, per row and component: vec_id, component (1-based), n (distinct vector count), deviation
    (squared distance from the mean, times n squared; null on 64-bit overflow), whitened, explained
    (the component's explained variance ratio), identity_error (of the whitened covariance).
    """
    quantize_expr = (
        "transform(embedding, c -> try_add(floor(64 * double(c)), 1000000L)) AS x"
    )
    embeddings = spread(
        read_table(spark, source, "embeddings").select("vec_id", "embedding")
    )
    vectors = embeddings.filter(all_finite("embedding")).selectExpr(
        "vec_id", quantize_expr
    )
    distinct_vectors = materialize(vectors.select("x").distinct())
    model = EmbeddingWhitening.fit(distinct_vectors, "x", components=16)

    valid_vectors = distinct_vectors.filter(
        all_finite("x") & (array_size("x") == len(model.origin))
    )
    by_dimension = (
        valid_vectors.select(posexplode("x"))
        .groupBy("pos")
        .agg(F.sum("col"), count("*"))
    )
    totals = sorted(by_dimension.collect())
    n = lit(totals[0][2] if totals else 0).cast("bigint")
    sums = array_literal([total for _, total, _ in totals], "array<bigint>")
    scaled_diffs = zip_with(
        "x", sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    zero = lit(0).cast("bigint")
    deviation = aggregate(
        scaled_diffs, zero, lambda acc, diff: try_add(acc, try_multiply(diff, diff))
    )

    rows = vectors.withColumn("deviation", deviation)
    return rows.select("vec_id", "deviation", posexplode(model.transform("x"))).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(array_literal(model.explained.tolist(), "array<double>"), "pos").alias(
            "explained"
        ),
        lit(model.identity_error(distinct_vectors, "x")).alias("identity_error"),
    )
