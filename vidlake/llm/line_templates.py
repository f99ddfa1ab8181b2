"""Removal of lines whose template recurs across documents.

Lines are parsed like log messages: by a tree of fixed depth whose first level
is the number of tokens and whose next levels are the leading tokens, with
tokens that hold digits read as variable fields.  Within a leaf, lines that
agree with a more common line in at least half of their further positions
share its template; the positions where they differ are fields too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.sinks.workspace import work_dir

_FIELD = "<*>"
#: A digit with the printable ASCII characters around it; no character is tried twice.
_WITH_DIGIT = r"(?<![!-~])[!-/:-~]*+[0-9][!-~]*+"
_UNSPACED = r"[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]"


def mask_digits(line: Column) -> Column:
    """A trimmed line with whatever holds digits replaced by a field mark."""
    text = F.trim(line)
    return F.when(text.rlike("[0-9]"), F.regexp_replace(text, _WITH_DIGIT, _FIELD)).otherwise(text)


def line_tokens(line: Column) -> Column:
    """The tokens of a line, those with digits as field marks."""
    return F.split(mask_digits(line), " ")


def parse_lines(text: Column, depth: int = 3, long_line: int = 50) -> Column:
    """For each line of a text its ``leaf`` in the tree, its ``template`` (null for a blank line) and its ``words``.

    In scripts without spaces every character counts as a word.  A template's lowest
    bit tells if its lines have more than ``long_line`` words.
    """
    def split(masked: Column) -> Column:
        unspaced = F.when(F.octet_length(masked) > 2 * F.length(masked), F.length(F.regexp_replace(masked, _UNSPACED, "")))
        return F.struct(F.split(masked, " ").alias("tokens"), F.coalesce(unspaced, F.lit(0)).alias("unspaced"))

    def key(line: Column) -> Column:
        tokens = line["tokens"]
        size = F.size(tokens)
        words = size + line["unspaced"]
        template = F.shiftleft(F.xxhash64(size, tokens), 1).bitwiseOR((words > long_line).cast("long"))
        return F.struct(
            F.when(size > depth, F.xxhash64(size, F.slice(tokens, 1, depth))).alias("leaf"),
            F.when((size > 1) | (tokens[0] != ""), template).alias("template"), words.alias("words"))

    return F.transform(F.transform(F.transform(F.split(text, "\n"), mask_digits), split), key)


def merge_templates(docs: DataFrame, lines: DataFrame, depth: int = 3, min_constant: float = 0.5) -> DataFrame:
    """Map templates that differ in fields without digits to a common one: ``template, merged, same``.

    ``docs`` has ``key, text``; ``lines`` has ``key, at, leaf, template`` for
    the lines of leaves with several templates.  Every token votes for the most
    common template of its leaf that has it in the same position.  A template
    joins the one that gets the votes of at least ``min_constant`` of its
    positions after the leading tokens.  ``same`` estimates the share of
    passages of five words that the two have in common.
    """
    places = (
        lines.groupBy("template", "leaf").agg(F.count("*").alias("n"), F.min(F.struct("key", "at")).alias("place"))
        .groupBy(F.col("place.key").alias("place_key"))
        .agg(F.collect_list(F.struct("template", "leaf", "n", "place.at")).alias("places"))
    )
    # Written once, as the texts are large and the tokens are read twice.
    folder = work_dir(docs.sparkSession, "line-tokens")
    rank = F.shiftleft("n", 32).bitwiseOR(F.col("template").bitwiseAND(F.lit(0xFFFFFFFF)))
    (
        docs.join(places, F.col("key") == F.col("place_key"))
        .select(F.split("text", "\n").alias("split"), "places")
        # Only the lines asked for leave the text, not the whole text once for each of them.
        .select(F.explode(F.transform("places", lambda place: F.struct(
            place["template"].alias("template"), place["leaf"].alias("leaf"), place["n"].alias("n"),
            F.get("split", place["at"]).alias("line")))).alias("place"))
        .select("place.*", line_tokens(F.col("place.line")).alias("all"))
        .select("template", rank.alias("rank"), (min_constant * (F.size("all") - depth)).alias("needed"),
                F.filter(F.transform("all", lambda token, i: F.when((i >= depth) & (token != _FIELD), F.xxhash64("leaf", i, token))),
                         lambda token: token.isNotNull()).alias("tokens"))
        .dropDuplicates(["template"]).write.parquet(folder)
    )
    tokens = docs.sparkSession.read.parquet(folder).select(
        "template", "rank", "needed", F.size("tokens").alias("constant"), F.explode("tokens").alias("token"))
    best = tokens.groupBy("token").agg(F.max_by("template", "rank").alias("merged"))
    joins = (
        tokens.join(best, "token").groupBy("template", "needed", "constant", "merged").agg(F.count("*").alias("votes"))
        .where((F.col("votes") >= F.col("needed")) & (F.col("template") != F.col("merged")))
        .groupBy("template").agg(F.max(F.struct("votes", "merged", "constant")).alias("best"))
        .select("template", "best.merged", F.greatest(F.lit(0.0), 1 - 5 * (1 - F.col("best.votes") / F.col("best.constant"))).alias("same"))
    )
    # A template that others join stays itself, so that each has one group.
    centres = joins.select(F.col("merged").alias("template")).distinct()
    return joins.join(centres, "template", "left_anti").unionByName(
        centres.select("template", F.col("template").alias("merged"), F.lit(1.0).alias("same")))


def drop_recurring_lines(
    docs: DataFrame, min_docs: int = 5, long_line: int = 50, min_docs_long: int = 2, copy_similarity: float = 0.75,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Return all rows and columns, without lines whose template recurs across documents.

    A template recurs if at least ``min_docs`` documents have it, or
    ``min_docs_long`` for lines of more than ``long_line`` words.  The
    document with the least id among them keeps its lines; the others lose them.
    A document is a copy of an earlier one if the lines first seen there make
    up ``copy_similarity`` of the words that the two have together.  It keeps
    these lines and loses the others, as the earlier one does, so that
    document-level deduplication finds the two alike.

    Two columns are added or replaced: ``n_lines`` and ``n_dropped``.  Null
    and empty texts stay as they are, with 0 lines.  Repeated rows with one id
    and text count as one document and are treated alike; rows without an id
    never lose a template that only such rows have.
    """
    spark = docs.sparkSession
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(F.col(text_column)).alias("hash"))

    # One small row per document, written once: the templates of its lines in order.
    folder = work_dir(spark, "line-templates")
    parsed = docs.where(F.length(text_column) > 0).select(
        key.alias("key"), parse_lines(F.col(text_column), long_line=long_line).alias("lines"))
    parsed.withColumn("size", F.aggregate("lines", F.lit(0), lambda n, line: n + line["words"])).write.parquet(f"{folder}/lines")
    templates = spark.read.parquet(f"{folder}/lines")

    placed = templates.select("key", "size", F.posexplode("lines").alias("at", "line")).select("key", "size", "at", "line.*")
    several = (
        placed.where("leaf is not null").groupBy("leaf").agg(F.min("template").alias("a"), F.max("template").alias("b"))
        .where("a <> b").select("leaf")
    )
    # Distinct numbers are told apart in linear time, distinct structs are not.
    distinct = templates.select("key", "size", F.explode(F.array_distinct(F.col("lines.template"))).alias("template")).withColumn(
        "words", F.when(F.col("template").bitwiseAND(F.lit(1)) == 1, long_line + 1).otherwise(0))
    placed.join(several, "leaf").write.parquet(f"{folder}/alike")
    alike = spark.read.parquet(f"{folder}/alike")
    merge_templates(docs.select(key.alias("key"), F.col(text_column).alias("text")), alike).write.parquet(f"{folder}/merged")
    merged = spark.read.parquet(f"{folder}/merged")

    documents = [F.count("*").alias("n_docs"), F.min("key.id").alias("first_id"), F.min_by("size", "key.id").alias("first_size"),
                 F.max("words").alias("words")]
    single = distinct.where("template is not null").groupBy("template").agg(*documents).join(merged, "template", "left_anti").withColumn("same", F.lit(1.0))
    groups = (
        alike.join(merged, "template").groupBy("merged", "key", "size").agg(F.max("words").alias("words"))
        .groupBy("merged").agg(*documents)
    )
    shared = (
        single.unionByName(merged.join(groups, "merged").drop("merged")).where("n_docs > 1")
        .select("template", "same", "first_id", "first_size",
                ((F.col("n_docs") >= min_docs) | (F.col("words") > long_line) & (F.col("n_docs") >= min_docs_long)).alias("recurs"))
    )
    shared.write.parquet(f"{folder}/shared")
    dropped = (
        placed.select("key", "size", "at", "template", "words").join(spark.read.parquet(f"{folder}/shared"), "template")
        .where(~F.col("key.id").eqNullSafe(F.col("first_id")))
        .groupBy("key", "size", "first_id", "first_size")
        .agg(F.sum(F.col("words") * F.col("same")).alias("common"), F.collect_list(F.when(F.col("recurs"), F.col("at"))).alias("drop"))
        .where((F.size("drop") > 0) & (F.col("common") < copy_similarity * (F.col("size") + F.col("first_size") - F.col("common"))))
        .groupBy("key").agg(F.flatten(F.collect_list("drop")).alias("drop"))
        .select(F.col("key").alias("drop_key"), "drop")
    )
    whole = docs.select(F.struct("*").alias("row"), key.alias("key"))
    text = F.col(f"row.`{text_column}`")
    joined = whole.join(dropped, F.col("key") == F.col("drop_key"), "left").select(
        "row", "drop", F.when(F.length(text) > 0, F.split(text, "\n")).alias("split"))
    numbers = F.array_except(F.sequence(F.lit(0), F.size("split") - 1), "drop")
    # The lambda names the split text twice: Spark then splits a text once, and not anew for every line.
    kept = F.array_join(F.transform(numbers, lambda i: F.when(i < F.size("split"), F.get("split", i))), "\n")
    result = {c: F.col(f"row.`{c}`") for c in docs.columns}
    result[text_column] = F.when(F.col("drop").isNull(), text).otherwise(kept)
    result["n_lines"] = F.coalesce(F.array_size("split"), F.lit(0))
    result["n_dropped"] = F.coalesce(F.array_size("drop"), F.lit(0))
    return joined.select(*[value.alias(name) for name, value in result.items()])
