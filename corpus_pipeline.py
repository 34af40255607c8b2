"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage and the input table directory.
All stages but the last preserve their input columns. Null ids, duplicate rows, extra columns and
empty tables are handled as documented by the operators in ``lumaframe.llm``.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from lumaframe.llm.columns import unpack_row
from lumaframe.llm.decontamination import decontaminate
from lumaframe.llm.jaccard import drop_near_duplicates
from lumaframe.llm.jobs import build_packed_pieces, read_table
from lumaframe.llm.language import fit_language_model, has_letter
from lumaframe.llm.line_dedup import drop_repeated_lines
from lumaframe.llm.packing import assemble_sequences
from lumaframe.runtime import Output, resolve_output_folder, spread, start_session
from lumaframe.sources.tables import overwrite_table

MIN_LANGUAGE_SCORE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the documents' labels and drop texts it cannot identify.

    Drops null texts, texts without letters and texts scoring below ``MIN_LANGUAGE_SCORE``. If no
    document is labeled, no model can be fitted and every text containing a letter is kept.
    """
    model = fit_language_model(docs)
    is_identified = model.predict()["score"] >= MIN_LANGUAGE_SCORE
    return docs.filter(is_identified if model.families else has_letter())


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long lines that appear in at least five documents, and update ``n_chars``.

    Documents with every line removed are dropped. Documents with no lines removed are returned
    unchanged, even if their text is null.
    """
    stripped_df = drop_repeated_lines(_with_row_struct(docs))
    is_changed = col("n_dropped") > 0
    updates = {"text": when(is_changed, col("kept_text")).otherwise(col("text"))}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_changed, length("kept_text")).otherwise(
            col("row.n_chars")
        )
    return unpack_row(stripped_df.filter("n_dropped < n_lines"), **updates)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, keep the smallest id.

    Of repeated rows one stays. A null id stays only if its group has no other. Texts without words
    are nobody's duplicates, and long texts are compared whole.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table, since they may also leak the answers.

    Each row is checked independently on its full text. Null or empty texts and benchmark items
    never match.
    """
    scored_df = decontaminate(
        _with_row_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return scored_df.filter("n_hit = 0").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and assign each piece a position in a 2048-token sequence.

    Each piece includes its token ``ids``. A null or empty text yields one piece containing only the
    end token, and long texts are split. Duplicate rows are packed separately, and the remaining
    document columns are dropped.
    """
    return build_packed_pieces(docs, with_ids=True)


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", strip_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: Output = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's result is written to ``output`` under the stage name and read back by the next
    stage, so losing an executor recomputes at most the current stage. Returns the packed pieces,
    which are also assembled into the ``sequences`` table with one row of token ids per sequence.
    """
    output_folder = resolve_output_folder(spark, output, "corpus")
    docs = spread(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = overwrite_table(stage(spark, docs, sf_dir), output_folder, name)
    overwrite_table(assemble_sequences(docs), output_folder, "sequences", wide=True)
    return docs


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select the operator's inputs plus the full row as a struct, to avoid column name clashes."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    tables, target = sys.argv[1:]
    run(start_session("corpus_pipeline"), tables, target).show()
