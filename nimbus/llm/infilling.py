"""Fill-in-the-middle examples: a text is cut at two line borders and its middle moved to the end.

The number of lines is counted first. One pattern per row then takes a lines as
prefix, b - a as middle and the rest as suffix in a single match. Its counted
groups are possessive, so the regular-expression engine walks through them in a
loop and texts of any length match without deep recursion.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.session import job
from nimbus.sources.tables import read_table

#: A line with its line feed, or the rest of the text after the last one.
LINE = r"[^\n]*\n|[^\n]+"


@dataclass(frozen=True)
class Infilling:
    """How texts are cut: marks before each part, percentages, and the seed of the random choices.

    ``spm_percent`` of the transformed texts put the suffix first.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    percent: int = 100
    spm_percent: int = 50
    seed: int = 7
    unit: str = LINE

    def __post_init__(self):
        marks = self.marks
        if not all(marks) or len(set(marks)) < 3:
            raise ValueError("marks must be distinct and not empty")
        # A mark that ends as another begins could seem to start within the text beside it.
        if any(a.endswith(b[:i]) for a in marks for b in marks for i in range(1, len(b))) or any(a in b for a in marks for b in marks if a != b):
            raise ValueError("marks must not overlap")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers of 32 bits drawn by the row's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, start, 8), 16, 10).cast("long") for start in (1, 9, 17, 25)]


def _literal(mark: str) -> str:
    return mark.replace("\\", "\\\\").replace("$", "\\$")


def with_infilling(docs: DataFrame, key: str = "doc_id", text: str = "text", how: Infilling = Infilling()) -> DataFrame:
    """Add the struct ``infilling`` of ``n`` (lines), ``form`` and ``output``.

    ``form`` is "psm" (prefix, suffix, middle), "spm" (suffix, prefix, middle)
    or "plain". A text that is null, empty, not chosen or already holds a mark
    stays plain. A null key draws like an empty one. Rows with equal keys draw
    equal numbers.
    """
    p, s, m = map(_literal, how.marks)
    rows = docs.select(F.struct("*").alias("_row"), F.coalesce(text, F.lit("")).alias("_text"), *[d.alias(f"_h{i}") for i, d in enumerate(_draws(F.col(key), how.seed))])
    rows = rows.withColumn("_n", F.regexp_count("_text", F.lit(how.unit)).cast("long"))
    one, other = F.col("_h0") % (F.col("_n") + 1), F.col("_h1") % (F.col("_n") + 1)
    marked = F.lit(False)
    for mark in how.marks:
        marked = marked | F.contains("_text", F.lit(mark))
    plain = (F.col("_text") == "") | marked | (F.col("_h2") % 100 >= how.percent)
    form = F.when(plain, "plain").when(F.col("_h3") % 100 < how.spm_percent, "spm").otherwise("psm")
    rows = rows.select("*", form.alias("_form"), F.least(one, other).alias("_a"), F.abs(one - other).alias("_b"))
    counted = lambda times: F.concat(F.lit(f"((?:{how.unit}){{"), F.col(times).cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"\A"), counted("_a"), counted("_b"), F.lit(r"((?s:.*))\z"))
    order = F.when(F.col("_form") == "spm", f"{s}$3{p}$1{m}$2").otherwise(f"{p}$1{s}$3{m}$2")
    output = F.when(F.col("_form") == "plain", F.col("_text")).otherwise(F.regexp_replace("_text", pattern, order))
    return rows.select("_row.*", F.struct(F.col("_n").alias("n"), F.col("_form").alias("form"), output.alias("output")).alias("infilling"))


def infilling_parts(output: Column, form: Column, how: Infilling = Infilling()) -> Column:
    """(prefix, middle, suffix) of a transformed text; null for a plain one."""
    quoted = "|".join(f"\\Q{mark}\\E" for mark in how.marks)
    parts = F.split(output, quoted)
    first, second, third = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    suffix_first = form == "spm"
    found = F.struct(
        F.when(suffix_first, second).otherwise(first).alias("prefix"), third.alias("middle"), F.when(suffix_first, first).otherwise(second).alias("suffix")
    )
    return F.when(form != "plain", found)


@job
def infilled_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The form, cuts and digests of every document's example, with the text restored from it."""
    done = with_infilling(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "infilling.*")
    parts = done.select("*", infilling_parts(F.col("output"), F.col("form")).alias("parts"))
    restored = F.coalesce(F.concat("parts.prefix", "parts.middle", "parts.suffix"), F.col("output"))
    return parts.select(
        "doc_id",
        "n",
        "form",
        F.length("parts.prefix").cast("long").alias("prefix_chars"),
        F.length("parts.middle").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
