"""Boilerplate line removal based on log template mining, in pure Spark SQL.

Lines are parsed like log messages, using a fixed-depth tree (He et al., "Drain", 2017). Tokens
containing a digit are masked as ``<*>``. The token count and leading tokens then select a leaf, and
similar lines within a leaf share a template whose variable positions are also ``<*>``.

Drain processes lines sequentially, whereas grouping within a leaf is order-independent here. A line
that may differ from its template in ``k`` variable fields is split into ``k + 1`` segments, so at
least one segment has no variable field, and lines that share a segment form a group. The group's
template uses the majority token at each position. This avoids pairwise line comparisons, and only
hashes are shuffled for lines that cannot recur.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.functions.aggregates import aliased_exprs
from trendmill.llm.groups import join_lookup, content_digest, salted_join, stored
from trendmill.llm.kernels import passthrough_columns
from trendmill.operators.salted import bloom_filter_join

WILDCARD = "<*>"
LINE_KEY_COLUMNS = "id, digest, line_no"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for the template parse tree.

    After its ``leading_tokens``, a line may differ from its template in at most ``max_fields``
    tokens or ``max_field_percent`` of the remaining tokens, whichever is fewer. Masked tokens do
    not count as differences.
    """

    leading_tokens: int = 2
    max_fields: int = 4
    max_field_percent: int = 40

    @property
    def rest(self) -> str:
        return f"greatest(size(tokens) - {self.leading_tokens}, 0)"

    @property
    def fields(self) -> str:
        return f"int(least({self.rest} * {self.max_field_percent}L DIV 100, {self.max_fields}))"

    @property
    def leaf(self) -> str:
        return f"xxhash64(size(tokens), slice(tokens, 1, {self.leading_tokens}))"

    @property
    def groups(self) -> str:
        """SQL for the segment hashes, plus a full-line hash so exact duplicates always match."""
        offsets = [
            f"int({self.rest} * {i}L DIV ({self.fields} + 1))"
            for i in range(self.max_fields + 2)
        ]
        segment_hashes = ", ".join(
            f"xxhash64(leaf, {start}, slice(tokens, {self.leading_tokens} + {start} + 1, {end} - {start}))"
            for start, end in zip(offsets, offsets[1:], strict=False)
        )
        return f"slice(array(form, {segment_hashes}), 1, IF({self.fields} = 0, 1, {self.fields} + 2))"


class RecurringLines(NamedTuple):
    """Recurring templates and the lines that match them.

    ``templates``: template_id, template, n_texts and first_id (the smallest id with a match).

    ``lines``: the id, text digest, line_no, template_id and first_id of every matching line. A line
    that matches several templates has one row per template.
    """

    templates: DataFrame
    lines: DataFrame


def find_recurring_lines(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    min_texts: int = 5,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
) -> RecurringLines:
    """Return the templates found in at least ``min_texts`` distinct texts, and their lines.

    Duplicate texts, including duplicate rows, count once: they are not boilerplate, and dropping
    their lines would remove the entire text. Repeats within a text also count once. Lines are split
    on line feeds, numbered from 0 and may be any length. Blank lines and null texts have no
    template, and an all-numeric line recurs only if the numbers themselves match.
    """
    texts = docs.select(
        F.col(key).alias("id"),
        content_digest(F.col(text)).alias("digest"),
        F.col(text).alias("text"),
    )
    lines = _group_lines(texts, tree, min_texts)
    variants = lines.groupBy("group", "form").agg(
        *aliased_exprs(members="count(*)", n_texts="count(DISTINCT digest)")
    )
    variants = stored(
        variants.join(_distinct_masked_lines(texts, lines), "form"), "line-variants"
    )
    templates = stored(_majority_templates(variants), "line-templates")

    mismatch_count = (
        "size(filter(zip_with(tokens, template, (own, kept) -> own <> kept), it -> it))"
    )
    matched_variants = salted_join(variants, templates, ["group"], "form").where(
        f"{mismatch_count} <= {tree.fields}"
    )
    matched_variants = matched_variants.selectExpr(
        "group", "form", "members", "xxhash64(template) AS template_id"
    )
    matched_lines = salted_join(
        lines,
        stored(matched_variants, "line-fits"),
        ["group", "form"],
        LINE_KEY_COLUMNS,
    )
    matched_lines = stored(
        matched_lines.select("id", "digest", "line_no", "template_id").distinct(),
        "lines",
    )

    template_counts = matched_lines.groupBy("template_id").agg(
        *aliased_exprs(
            members="count(*)", n_texts="count(DISTINCT digest)", first_id="min(id)"
        )
    )
    recurring = stored(
        template_counts.where(f"n_texts >= {min_texts}"), "recurring-templates"
    )
    template_strings = templates.selectExpr(
        "xxhash64(template) AS template_id", "array_join(template, ' ') AS template"
    )
    return RecurringLines(
        template_strings.distinct().join(recurring.drop("members"), "template_id"),
        salted_join(
            matched_lines, recurring.drop("n_texts"), ["template_id"], LINE_KEY_COLUMNS
        ),
    )


def drop_recurring_lines(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    min_texts: int = 5,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove the lines found by `find_recurring_lines` and add ``n_lines`` and ``dropped_lines``.

    All other lines are unchanged. A text becomes empty if all its lines are dropped, and a null
    text stays null with zero lines. With ``keep_first``, each template is retained in the rows with
    the smallest matching key, so it is never removed from the corpus entirely. Null keys sort last.
    """
    lines = find_recurring_lines(
        docs, key=key, text=text, min_texts=min_texts, tree=tree
    ).lines
    if keep_first:
        lines = lines.where("NOT id <=> first_id")
    dropped = lines.groupBy("id", "digest").agg(
        *aliased_exprs(dropped="sort_array(collect_set(line_no))")
    )
    join_keys = {"id": F.col(key), "digest": content_digest(F.col(text))}
    joined = join_lookup(
        docs, stored(dropped, "dropped-lines"), F.col(key), **join_keys
    )

    original_text = F.col("row")[text]
    retained_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), at -> lines[at])"
    )
    cleaned_text = F.when(F.col("dropped").isNull(), original_text).otherwise(
        F.array_join(retained_lines, "\n")
    )
    cleaned_docs = joined.withColumn("lines", F.split(original_text, "\n")).withColumn(
        "row", F.col("row").withField(text, cleaned_text)
    )
    return cleaned_docs.select(
        *passthrough_columns(docs, ["n_lines", "dropped_lines"], within="row"),
        F.expr("coalesce(array_size(lines), 0) AS n_lines"),
        F.expr("coalesce(dropped, array()) AS dropped_lines"),
    )


def _with_tokens(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its masked ``tokens``. Most lines only need a split on spaces."""
    normalized = r"trim(regexp_replace(line, r'\s+', ' '))"
    masked = rf"regexp_replace({normalized}, r'(?<!\S)[^\s\d]*+\d\S*+', '{WILDCARD}')"
    tokens = rf"""split(
        CASE WHEN NOT (line RLIKE r'[\d\x09-\x0D]' OR contains(line, '  ')) THEN trim(line)
             WHEN line RLIKE r'(?<!\S)[^\s\d]++(?!\S)' THEN {masked}
             ELSE {normalized} END, ' ')"""
    return lines.selectExpr("*", f"{tokens} AS tokens").drop("line")


def _group_lines(
    texts: DataFrame, tree: TemplateTreeConfig, min_texts: int
) -> DataFrame:
    """Return one row per line and group, for groups in at least ``min_texts`` distinct texts."""
    lines = texts.selectExpr(
        "id", "digest", r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    parsed = _with_tokens(lines.where(r"line RLIKE r'\S'")).selectExpr(
        "*", f"{tree.leaf} AS leaf", "xxhash64(tokens) AS form"
    )
    line_hashes = parsed.selectExpr(
        "id", "digest", "line_no", "leaf", f"{tree.groups} AS groups"
    )
    line_hashes = stored(line_hashes, "line-outline")

    leaves = line_hashes.groupBy("leaf").agg(*aliased_exprs(members="count(*)"))
    leaves = stored(leaves.where(f"members >= {min_texts}"), "line-leaves")
    candidates = stored(
        salted_join(line_hashes, leaves, ["leaf"], LINE_KEY_COLUMNS).drop("leaf"),
        "line-outline",
    )
    memberships = candidates.selectExpr(
        "id", "digest", "line_no", "groups[0] AS form", "explode(groups) AS group"
    )
    groups = memberships.groupBy("group").agg(
        *aliased_exprs(members="count(*)", n_texts="count(DISTINCT digest)")
    )
    groups = stored(
        groups.where(f"n_texts >= {min_texts}").drop("n_texts"), "line-groups"
    )
    return stored(
        salted_join(memberships, groups, ["group"], LINE_KEY_COLUMNS), "lines"
    )


def _distinct_masked_lines(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the tokens of each distinct masked line, re-read from one of its occurrences."""
    occurrences = (
        lines.groupBy("form")
        .agg(*aliased_exprs(place=f"min(struct({LINE_KEY_COLUMNS}))"))
        .select("place.*")
    )
    line_numbers = occurrences.groupBy("id", "digest").agg(
        *aliased_exprs(wanted="collect_list(line_no)")
    )
    matched_texts = bloom_filter_join(
        texts, stored(line_numbers, "line-places"), ["id", "digest"], "id"
    )
    # Explode a single-element array so the text is not re-split for every requested line.
    split_texts = matched_texts.selectExpr(
        "wanted", r"explode(array(split(text, '\n'))) AS lines"
    )
    tokens = _with_tokens(
        split_texts.selectExpr("explode(transform(wanted, at -> lines[at])) AS line")
    )
    return tokens.selectExpr("xxhash64(tokens) AS form", "tokens").distinct()


def _majority_templates(variants: DataFrame) -> DataFrame:
    """Build each group's template from the strict majority token per position, or a wildcard."""
    tokens = variants.selectExpr(
        "group", "n_texts", "posexplode(tokens) AS (at, token)"
    )
    votes = tokens.groupBy("group", "at", "token").agg(
        *aliased_exprs(votes="sum(n_texts)", members="count(*)")
    )
    positions = votes.groupBy("group", "at").agg(
        *aliased_exprs(
            token=f"IF(2 * max(votes) > sum(votes), max_by(token, votes), '{WILDCARD}')",
            members="sum(members)",
        )
    )
    return positions.groupBy("group").agg(
        *aliased_exprs(
            template="sort_array(collect_list(struct(at, token))).token",
            members="max(members)",
        )
    )
