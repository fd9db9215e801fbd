"""Boilerplate line removal using a fixed-depth log-template tree (based on Drain, He et al., 2017).

Tokens that look like variables are first masked with wildcards. Each line is then routed to a leaf by its
token count and leading tokens, and is compared only with the lines in that leaf. Drain scans a leaf
sequentially, which would put a large leaf in a single task and make the templates order-dependent. Here the
rest of a line is split into fields, and lines share a template if they match in all but one or two fields,
which become wildcards. This is a group-by, which Spark can parallelise and pre-aggregate as usual.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.columns import column
from tableferry.llm.batches import to_bytes_list, iter_slices
from tableferry.llm.frames import join_decisions, row_content_key, materialise, text_of
from tableferry.llm.simhash import NearDuplicateDetector
from tableferry.operators.joins import lookup_join
from tableferry.storage.scratch import ScratchSpace, scratch_space

WILDCARD = b"<*>"
# Matches variable tokens: numbers, dates, ids, email addresses and URLs.
VARIABLE_TOKEN_PATTERN = re.compile(rb"[0-9@]|://")
NUM_FIELDS = 4
MAX_VARIABLE_FIELDS = 2
# The combinations of fields that a template may replace with wildcards, from most specific to most general.
WILDCARD_COMBINATIONS = [
    fields
    for count in range(MAX_VARIABLE_FIELDS + 1)
    for fields in itertools.combinations(range(NUM_FIELDS), count)
]
LINE_SCHEMA = "key binary, line int, leaf long, tokens int, constants int, hashes array<int>, sizes array<int>"


@dataclass(frozen=True)
class LineTemplateDeduplicator:
    """Drops lines whose template occurs in at least ``min_documents`` distinct texts.

    The tree's levels are the token count and the first ``leading_tokens`` tokens. A template with variable fields
    must keep a ``similarity`` fraction of the line's tokens, and at least ``min_constants``, as constants, so that
    short sentences do not match by chance. With ``keep_first``, a template's first line is kept in the text with
    the smallest id, so that a passage shared by many documents is not removed from all of them. Near-duplicates
    grouped by ``near_copies`` count as one text, which leaves them intact for a later deduplication step.

    Lines are split on ``\\n``. Blank lines and null or empty texts are always kept. Exact duplicates count once
    and get the same result regardless of their ids, which may be null or non-unique. A document is kept even if
    all its lines are dropped. Each text is parsed in a single task, producing one narrow row per line. Other
    columns do not affect the result, and empty input gives an empty result.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    similarity: float = 0.5
    min_constants: int = 5
    keep_first: bool = False
    near_copies: NearDuplicateDetector | None = None
    id_column: str = "doc_id"
    text_column: str = "text"

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the cleaned ``text``, ``n_dropped`` and the dropped lines' ``templates`` for each row."""
        rows = docs.select(column(self.id_column), column(self.text_column))
        doc_id = F.col("row")[self.id_column].alias("doc_id")
        n_dropped = F.size("templates").cast("long")
        return self._cleaned(rows).select(
            doc_id, "text", n_dropped.alias("n_dropped"), "templates"
        )

    def drop_from(self, docs: DataFrame) -> DataFrame:
        """Remove boilerplate lines from the text column, preserving all rows and columns."""
        output_columns = (
            F.col("text") if name == self.text_column else F.col("row")[name]
            for name in docs.columns
        )
        return self._cleaned(docs).select(
            *(value.alias(name) for name, value in zip(docs.columns, output_columns))
        )

    def parse(self, line: bytes) -> list[list[bytes]]:
        """Split a line into leading tokens and fields. An all-variable line stays unmasked to match only itself."""
        tokens = line.split()
        if VARIABLE_TOKEN_PATTERN.search(line):
            masked = [
                WILDCARD if VARIABLE_TOKEN_PATTERN.search(token) else token
                for token in tokens
            ]
            tokens = masked if masked.count(WILDCARD) < len(masked) else tokens
        num_remaining = max(len(tokens) - self.leading_tokens, 0)
        boundaries = [
            0,
            *(
                self.leading_tokens + num_remaining * field // NUM_FIELDS
                for field in range(NUM_FIELDS + 1)
            ),
        ]
        return [tokens[start:end] for start, end in itertools.pairwise(boundaries)]

    def template(self, line: bytes, combination_index: int) -> bytes:
        leading, *fields = self.parse(line)
        masked = (
            (
                [WILDCARD] * len(field)
                if i in WILDCARD_COMBINATIONS[combination_index]
                else field
            )
            for i, field in enumerate(fields)
        )
        return b" ".join(itertools.chain(leading, *masked))

    def _cleaned(self, docs: DataFrame) -> DataFrame:
        @F.arrow_udf("text string, templates array<string>")
        def drop_lines(texts: pa.Array, drops: pa.Array) -> pa.Array:
            cleaned_texts, templates = [], []
            for chunk in iter_slices(texts):
                for text, text_drops in zip(
                    to_bytes_list(texts[chunk]), drops[chunk].to_pylist()
                ):
                    lines = text.split(b"\n") if text_drops else []
                    combination_by_line = {
                        drop["line"]: drop["choice"] for drop in text_drops or ()
                    }
                    cleaned_texts.append(
                        text
                        and b"\n".join(
                            line
                            for i, line in enumerate(lines)
                            if i not in combination_by_line
                        )
                    )
                    templates.append(
                        [
                            self.template(lines[i], combination_by_line[i])
                            for i in sorted(combination_by_line)
                        ]
                    )
            arrays = [
                pa.array(cleaned_texts, pa.string()),
                pa.array(templates, pa.list_(pa.string())),
            ]
            return pa.StructArray.from_arrays(arrays, ["text", "templates"])

        # Only texts with lines to drop are sent to the Python worker.
        rows = join_decisions(
            docs, row_content_key(text_of(self.text_column)), self._drops(docs)
        )
        text = F.col("row")[self.text_column]
        rows = rows.withColumn(
            "cleaned",
            drop_lines(F.when(F.isnotnull("drops"), F.make_valid_utf8(text)), "drops"),
        )
        return rows.select(
            "row", F.coalesce("cleaned.text", text).alias("text"), "cleaned.templates"
        )

    def _drops(self, docs: DataFrame) -> DataFrame:
        """Return the line numbers to drop from each affected text, each with its most specific frequent template."""
        text = text_of(self.text_column)
        texts = docs.select(row_content_key(text).alias("key"), text.alias("text"))
        with scratch_space(docs.sparkSession) as scratch:
            line_hash = F.xxhash64("leaf", "hashes")
            lines = scratch.stage(
                texts.mapInArrow(self._parse_all, LINE_SCHEMA).withColumn(
                    "form", line_hash
                )
            ).rows
            # Deduplicate identical texts. Also grouping by form would stop Spark from splitting the skewed join.
            deduplicated = self._suspects(lines, scratch).drop("form").distinct()
            candidate_lines = scratch.stage(
                deduplicated.withColumn("form", line_hash)
            ).rows
            matches = scratch.stage(
                self._matches(self._by_group(candidate_lines, texts, scratch), scratch)
            )
            best_matches = matches.rows.groupBy("form").agg(
                F.min("choice").alias("choice")
            )
            dropped = lookup_join(
                candidate_lines.select("form", "key", "line"),
                best_matches,
                ["form"],
                "inner",
                ["key"],
                matches.count,
            )
            if self.keep_first:
                dropped = dropped.join(
                    self._first_lines(docs, candidate_lines, matches.rows),
                    ["key", "line"],
                    "left_anti",
                )
            return materialise(
                dropped.groupBy("key").agg(
                    F.collect_list(F.struct("line", "choice")).alias("drops")
                )
            ).rows

    def _suspects(self, lines: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Prefilter to lines with a field that is frequent in their leaf, which any frequent template requires.

        Leaves grow with the corpus, but fields of ordinary prose stay rare, so few lines pass this filter.
        At least one of the first three fields must be constant, so only those are checked. Adaptive query
        execution splits the skewed join partitions caused by lines that occur in very many documents.
        """
        field_hashes = (
            F.xxhash64("leaf", F.lit(field), F.col("hashes")[field])
            for field in range(MAX_VARIABLE_FIELDS + 1)
        )
        branches = lines.select(
            "form", F.explode(F.array(*field_hashes)).alias("branch")
        )
        frequent_branches = scratch.stage(self._frequent(branches, "branch")).rows.hint(
            "shuffle_hash"
        )
        line_hashes = scratch.stage(
            branches.join(frequent_branches, "branch", "left_semi")
            .select("form")
            .distinct()
        ).rows
        return lines.join(line_hashes.hint("shuffle_hash"), "form", "left_semi")

    def _by_group(
        self, candidate_lines: DataFrame, texts: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Re-key the lines so that all texts in a near-duplicate group share one ``key``."""
        if self.near_copies is None:
            return candidate_lines
        groups = replace(self.near_copies, id_column="key", text_column="text").groups(
            texts
        )
        groups = (
            groups.selectExpr("doc_id AS key", "component_id").distinct().hint("merge")
        )
        grouped = (
            candidate_lines.join(groups, "key")
            .drop("key", "line")
            .withColumnRenamed("component_id", "key")
        )
        # Every task emits a few rows per common line, so stage the result to read it back in a few full splits.
        return scratch.stage(grouped.distinct()).rows

    def _matches(self, candidate_lines: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Match each ``form`` (the hash shared by lines with the same tokens) to its frequent templates.

        The first ``min_documents`` texts per form are enough to determine whether a template reaches that threshold.
        """
        rank = F.dense_rank().over(Window.partitionBy("form").orderBy("key"))
        capped_lines = scratch.stage(
            candidate_lines.withColumn("rank", rank).where(
                F.col("rank") <= self.min_documents
            )
        ).rows
        candidates = capped_lines.select(
            "form", "key", "rank", F.inline(self._candidates())
        )
        frequent = scratch.stage(
            self._frequent(candidates.select("template", "key").distinct(), "template")
        )
        form_templates = candidates.where("rank = 1").select(
            "form", "template", "choice"
        )
        return lookup_join(
            form_templates,
            frequent.rows,
            ["template"],
            "left_semi",
            ["form"],
            frequent.count,
        ).distinct()

    def _frequent(self, df: DataFrame, column_name: str) -> DataFrame:
        return (
            df.groupBy(column_name)
            .count()
            .where(F.col("count") >= self.min_documents)
            .select(column_name)
        )

    def _first_lines(
        self, docs: DataFrame, candidate_lines: DataFrame, matches: DataFrame
    ) -> DataFrame:
        """Return the first line of each template, ordered by document id."""
        keyed = docs.select(
            row_content_key(text_of(self.text_column)).alias("key"),
            column(self.id_column).alias("id"),
        )
        lines_with_ids = candidate_lines.join(
            keyed.groupBy("key").agg(F.min("id").alias("id")), "key"
        )
        first_lines = lines_with_ids.groupBy("form").agg(
            F.min(F.struct(F.isnull("id"), "id", "key", "line")).alias("first")
        )
        first_lines = (
            matches.join(first_lines, "form")
            .groupBy("template")
            .agg(F.min("first").alias("first"))
        )
        return first_lines.select("first.key", "first.line")

    def _candidates(self) -> Column:
        """Build an array of a line's candidate templates, each a hash of the leaf and the constant fields."""
        templates = []
        for index, wildcard_fields in enumerate(WILDCARD_COMBINATIONS):
            constant_hashes = ", ".join(
                f"hashes[{field}]"
                for field in range(NUM_FIELDS)
                if field not in wildcard_fields
            )
            num_constants = " - ".join(
                ["constants", *(f"sizes[{field}]" for field in wildcard_fields)]
            )
            condition = (
                f"{num_constants} >= greatest({self.min_constants}, {self.similarity} * tokens)"
                if wildcard_fields
                else "true"
            )
            template = f"struct(xxhash64(leaf, {index}, {constant_hashes}) AS template, {index} AS choice)"
            templates.append(f"if({condition}, {template}, NULL)")
        return F.array_compact(F.array(*map(F.expr, templates)))

    def _parse_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        int_list_type = pa.list_(pa.int32())
        dtypes = [
            pa.binary(),
            pa.int32(),
            pa.int64(),
            pa.int32(),
            pa.int32(),
            int_list_type,
            int_list_type,
        ]
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                rows = [
                    (key, line_number, *self._signature(line))
                    for key, text in zip(
                        batch["key"][chunk].to_pylist(),
                        to_bytes_list(batch["text"][chunk]),
                    )
                    for line_number, line in enumerate(text.split(b"\n"))
                    if line and not line.isspace()
                ]
                if rows:
                    names = [field.split()[0] for field in LINE_SCHEMA.split(", ")]
                    yield pa.record_batch(
                        [
                            pa.array(values, dtype)
                            for values, dtype in zip(zip(*rows), dtypes)
                        ],
                        names,
                    )

    def _signature(self, line: bytes) -> tuple[int, int, int, list[int], list[int]]:
        """Return a line's leaf hash, token count and constant count, plus each field's hash and constant count."""
        parts = self.parse(line)
        num_tokens = sum(map(len, parts))
        texts = list(map(b" ".join, parts))
        constant_counts = [
            len(part) - (WILDCARD in text and part.count(WILDCARD))
            for part, text in zip(parts, texts)
        ]
        hashes = [xxhash.xxh32_intdigest(text) - 2**31 for text in texts[1:]]
        return (
            xxhash.xxh64_intdigest(texts[0], num_tokens) - 2**63,
            num_tokens,
            sum(constant_counts),
            hashes,
            constant_counts[1:],
        )
