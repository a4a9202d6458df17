"""Strip boilerplate lines, including those whose dates, counters or names vary between documents.

Lines are parsed like log messages, using a fixed-depth tree (cf. He et al., "Drain", 2017): the first level is the
token count, and the following levels are the leading tokens. Variable-like tokens are masked with wildcards first.
Within a leaf, lines that match at enough positions form a template, and the other positions are its variable fields.

A conventional log parser processes each leaf sequentially, so its templates depend on input order. This version
counts the document frequency of each (position, token) pair per leaf, and assigns each line to the template defined
by its highest-support positions. It needs only aggregations and joins, so even a hot leaf never has to fit in one task.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    greatest,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from headworks.llm.near_duplicates import (
    SimilarityConfig,
    find_copies,
    track_components,
)
from headworks.llm.tasks import select_id_and_text, pack_rows
from headworks.operators.joins import broadcast_if_small, skew_aware_join
from headworks.session import materialize, materialized

WILDCARD = "<*>"
# Matches numbers, dates, identifiers, email addresses and URLs.
_VARIABLE = r"[0-9@]|://"


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings and thresholds for template mining.

    Lines of one template match on their ``leading_tokens``, at least one more token, and ``min_percent`` of all tokens.
    A template is recurring if it appears in at least ``min_documents`` distinct texts. Exact duplicates count once, so
    duplicating a document does not make its content boilerplate. Lines longer than ``long_line_words`` words are
    unlikely to repeat by chance, so they are recurring as soon as two distinct texts match on all their tokens.
    """

    leading_tokens: int = 2
    min_percent: int = 60
    min_documents: int = 5
    long_line_words: int = 50

    def leaf(self, tokens: Column) -> Column:
        return xxhash64(size(tokens), F.slice(tokens, 1, self.leading_tokens))

    def places_to_agree(self, tokens: Column) -> Column:
        min_matches = ceil(size(tokens).cast("long") * self.min_percent / 100).cast(
            "int"
        )
        return least(greatest(min_matches, lit(self.leading_tokens + 1)), size(tokens))


def _lines(text: Column) -> Column:
    return split(text.cast("string"), "\n")


def _with_tokens(lines: DataFrame) -> DataFrame:
    """Tokenize each ``line`` on whitespace and mask its variables. Mostly variable lines are data and stay unmasked."""
    words, masked = col("words"), col("masked")
    mask_expr = transform(
        words, lambda word: when(word.rlike(_VARIABLE), WILDCARD).otherwise(word)
    )
    with_words = lines.withColumn("words", regexp_extract_all("line", lit(r"\S+"), 0))
    with_masked = with_words.withColumn(
        "masked", when(col("line").rlike("[0-9@:]"), mask_expr)
    )
    is_mostly_text = masked.isNotNull() & (
        2 * size(array_remove(masked, WILDCARD)) >= size(words)
    )
    return with_masked.withColumn(
        "tokens", when(is_mostly_text, masked).otherwise(words)
    )


def _with_line_numbers(rows: DataFrame, lines: DataFrame, how: str) -> DataFrame:
    """Add ``numbers`` to each packed row: the line numbers that ``lines`` lists for that document."""
    by_doc = lines.groupBy(
        col("doc_id").alias("of_id"), col("text_key").alias("of_text")
    )
    by_doc = broadcast_if_small(
        materialize(by_doc.agg(collect_set("number").alias("numbers")))
    )
    return rows.join(
        by_doc,
        col("doc_id").eqNullSafe(col("of_id")) & (col("text_key") == col("of_text")),
        how,
    )


def _select_texts_by_id(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Select the id and text of the documents listed in ``doc_ids``, a materialized DataFrame."""
    return select_id_and_text(docs).join(
        broadcast_if_small(doc_ids), "doc_id", "left_semi"
    )


def _split_groups_by_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Split the groups in ``members`` by connected component, and assign each subgroup its own ``original``."""
    subgroup_key = xxhash64("original", "component_id")
    subgroups = members.join(broadcast_if_small(components), "doc_id").select(
        *components.columns, subgroup_key.alias("part")
    )
    originals = materialize(
        subgroups.groupBy("part").agg(F.min("doc_id").alias("original"))
    )
    return skew_aware_join(subgroups, originals, "part", "doc_id").drop("part")


@dataclass(frozen=True)
class Boilerplate:
    """The result of running :func:`find_boilerplate` on ``docs``.

    A variant is a distinct masked line. ``occurrences`` records where each variant appears and, for an exempted
    duplicate, the id of its ``original``. ``assigned`` maps variants to templates, and ``variants`` holds the variants
    of recurring templates.
    """

    docs: DataFrame
    occurrences: DataFrame
    variants: DataFrame
    spellings: DataFrame
    assigned: DataFrame
    tree: TemplateTree

    def templates(self) -> DataFrame:
        """Return each recurring ``template``, with ``<*>`` for its variable fields, and its ``n_documents``."""
        variant_tokens = self.spellings.join(self.variants, "variant")
        cells = variant_tokens.select(
            "template_id", "n_documents", posexplode("tokens").alias("place", "token")
        )
        field = when(F.min("token") == F.max("token"), F.min("token")).otherwise(
            WILDCARD
        )
        fields = cells.groupBy("template_id", "n_documents", "place").agg(
            field.alias("field")
        )
        template = array_join(
            sort_array(collect_list(struct("place", "field")))["field"], " "
        )
        return (
            fields.groupBy("template_id", "n_documents")
            .agg(template.alias("template"))
            .drop("template_id")
        )

    def sparing_copies(
        self, similarity: SimilarityConfig = SimilarityConfig()
    ) -> Boilerplate:
        """Exclude near duplicates from the document counts, and let each keep the lines that its original keeps.

        Stripping an article's lines from its edited copies would leave fragments that are no longer detected as
        duplicates. A document is exempted only if it is a confirmed near duplicate both in the input and in
        ``report(keep_first=True)``. Removing boilerplate can split a group, so groups are rechecked until none splits.
        Later iterations compare only the changed groups and the texts that could link to them.
        """
        affected_ids = materialize(
            self._dropped(keep_first=False).select("doc_id").distinct()
        )
        if affected_ids.isEmpty():
            return self
        duplicates = find_copies(
            _select_texts_by_id(self.docs, affected_ids), similarity
        )
        prev_components = None
        while n_duplicates := duplicates.count():
            recounted = self._not_counting(duplicates)
            groups = recounted._confirmed(duplicates, prev_components, similarity)
            duplicates = groups.where("doc_id != original").select("doc_id", "original")
            # Each split promotes one duplicate to an original, so an unchanged count means convergence.
            if duplicates.count() == n_duplicates:
                return recounted
            prev_components = groups.where("version IS NOT NULL").drop("original")
        return self

    def _not_counting(self, duplicates: DataFrame) -> Boilerplate:
        occurrences = skew_aware_join(
            self.occurrences.drop("original"), duplicates, "doc_id", "number", "left"
        )
        variants = _recurring_variants(
            occurrences.where(col("original").isNull()), self.assigned, self.tree
        )
        return replace(self, occurrences=occurrences, variants=variants)

    @materialized
    def _confirmed(
        self,
        duplicates: DataFrame,
        prev_components: DataFrame | None,
        similarity: SimilarityConfig,
    ) -> DataFrame:
        """Recompute the ``original`` of each duplicate after stripping recurring lines from its group.

        Groups that lose lines are returned in full, with the :func:`track_components` columns for the next iteration.
        """
        members = self._groups_losing_lines(duplicates)
        if members.isEmpty():
            return duplicates
        stripped = materialize(
            replace(self, docs=_select_texts_by_id(self.docs, members)).report(
                keep_first=True
            )
        )
        confirmed = _split_groups_by_component(
            members, track_components(stripped, prev_components, similarity)
        )
        unchanged = duplicates.join(broadcast_if_small(members), "doc_id", "left_anti")
        return unchanged.unionByName(confirmed, allowMissingColumns=True)

    def _groups_losing_lines(self, duplicates: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``original`` for all members, including originals, of groups where any text changes."""
        changed = self._dropped(keep_first=True).selectExpr(
            "coalesce(original, doc_id) AS original", "false AS is_copy"
        )
        flagged = changed.union(duplicates.selectExpr("original", "true AS is_copy"))
        groups = flagged.groupBy("original").agg(
            (F.min("is_copy") < F.max("is_copy")).alias("is_in_both")
        )
        originals = materialize(groups.where("is_in_both").select("original"))
        affected = skew_aware_join(duplicates, originals, "original", "doc_id")
        return materialize(
            affected.unionByName(originals.withColumn("doc_id", col("original")))
        )

    def _dropped(self, keep_first: bool) -> DataFrame:
        lines = skew_aware_join(self.occurrences, self.variants, "variant", "doc_id")
        is_copy_of_first = coalesce(col("original") == col("first_id"), lit(False))
        return (
            lines.where((col("text_key") != col("first_text")) & ~is_copy_of_first)
            if keep_first
            else lines
        )

    def _stripped(self, keep_first: bool) -> DataFrame:
        rows = _with_line_numbers(
            pack_rows(self.docs), self._dropped(keep_first), "left"
        )
        # Rebuild the text from the slices between dropped lines.
        bounds = concat(array(lit(-1)), sort_array("numbers"))

        def join_remaining_lines(lines: Column) -> Column:
            def slice_between(lower: Column, upper: Column) -> Column:
                return F.slice(
                    lines, lower + 2, coalesce(upper, size(lines)) - lower - 1
                )

            return array_join(
                flatten(zip_with(bounds, sort_array("numbers"), slice_between)), "\n"
            )

        text = col("row.text").cast("string")
        cleaned = when(col("numbers").isNull(), text).otherwise(
            transform(array(_lines(text)), join_remaining_lines)[0]
        )
        n_dropped = coalesce(array_size("numbers"), lit(0)).cast("long")
        return rows.select(
            "row", "doc_id", cleaned.alias("text"), n_dropped.alias("n_dropped_lines")
        )

    def report(self, keep_first: bool = False) -> DataFrame:
        """Return ``doc_id``, ``text`` with recurring lines removed, and ``n_dropped_lines`` for each row.

        With ``keep_first``, a template's lines are kept in the document with the smallest id and its exact duplicates,
        so a widely quoted passage is not lost entirely. Blank lines are preserved. Null texts stay null, and a text
        with all its lines removed becomes empty.
        """
        return self._stripped(keep_first).drop("row")

    def strip_documents(self, keep_first: bool = False) -> DataFrame:
        """Return the documents with the cleaned text from :meth:`report`, dropping any that stripping left blank."""
        stripped = self._stripped(keep_first).where(
            (col("n_dropped_lines") == 0) | col("text").rlike(r"\S")
        )
        return stripped.select(
            col("row").withField("text", col("text")).alias("row")
        ).select("row.*")


@materialized
def _find_candidate_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each line's location and variant, pruning leaves that cannot contain a recurring line."""
    numbered = posexplode(_lines(col("row.text"))).alias("number", "line")
    rows = pack_rows(docs).select("doc_id", "text_key", numbered)
    hashes = tree.leaf(col("tokens")).alias("leaf"), xxhash64("tokens").alias("variant")
    parsed = _with_tokens(rows.where(col("line").rlike(r"\S")))
    is_long = (size("tokens") > tree.long_line_words).alias("is_long")
    lines = materialize(parsed.select("doc_id", "text_key", "number", is_long, *hashes))
    may_share_passage = F.max("is_long") & (F.min("text_key") < F.max("text_key"))
    is_candidate = (count("*") >= tree.min_documents) | may_share_passage
    candidate_leaves = (
        lines.groupBy("leaf")
        .agg(is_candidate.alias("is_busy"))
        .where("is_busy")
        .select("leaf")
    )
    return skew_aware_join(lines, materialize(candidate_leaves), "leaf", "doc_id").drop(
        "leaf"
    )


@materialized
def _fetch_variant_tokens(docs: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each variant's ``tokens``, read from one example line, and its distinct text count, ``n_texts``."""
    example = F.min(struct("doc_id", "text_key", "number")).alias("example")
    variants = materialize(
        occurrences.groupBy("variant").agg(
            count_distinct("text_key").alias("n_texts"), example
        )
    )
    example_docs = _with_line_numbers(
        pack_rows(docs), variants.select("example.*"), "inner"
    )
    example_lines = transform(
        array(_lines(col("row.text"))),
        lambda lines: transform("numbers", lambda i: lines[i]),
    )
    tokenized = _with_tokens(
        example_docs.select(explode(example_lines[0]).alias("line")).distinct()
    )
    counts = broadcast_if_small(variants.select("variant", "n_texts"))
    return tokenized.select(xxhash64("tokens").alias("variant"), "tokens").join(
        counts, "variant"
    )


@materialized
def _assign_templates(spellings: DataFrame, tree: TemplateTree) -> DataFrame:
    """Derive each variant's template id from its highest-support token positions, breaking ties left to right."""
    tokens = col("tokens")
    with_leaf = spellings.withColumns(
        {"leaf": tree.leaf(tokens), "needed": tree.places_to_agree(tokens)}
    )
    cells = with_leaf.select(
        "variant",
        "n_texts",
        "leaf",
        "needed",
        posexplode(tokens).alias("place", "token"),
    )
    cells = cells.withColumn("cell", xxhash64("leaf", "place", "token")).drop(
        "leaf", "token"
    )
    support = cells.groupBy("cell").agg(F.sum("n_texts").alias("support"))
    frequent = skew_aware_join(
        cells,
        materialize(support.where(col("support") >= tree.min_documents)),
        "cell",
        "variant",
    )
    cells_by_support = sort_array(
        collect_list(struct(-col("support"), "place", "cell"))
    )["cell"]
    ranked = (
        frequent.groupBy("variant", "needed")
        .agg(cells_by_support.alias("cells"))
        .where("size(cells) >= needed")
    )
    return ranked.select(
        "variant", xxhash64(F.slice("cells", 1, col("needed"))).alias("template_id")
    )


def _document_frequency(lines: DataFrame, *keys: str) -> DataFrame:
    """Count the distinct texts for each value of ``keys``, and identify the one with the smallest document id."""
    distinct_texts = lines.groupBy(*keys, col("text_key").alias("first_text")).agg(
        F.min("doc_id").alias("first_id")
    )
    agg_exprs = count("*").alias("n_documents"), F.min(
        struct("first_id", "first_text")
    ).alias("first")
    return (
        distinct_texts.groupBy(*keys)
        .agg(*agg_exprs)
        .select(*keys, "n_documents", "first.*")
    )


@materialized
def _recurring_variants(
    occurrences: DataFrame, assigned: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return the variants whose templates recur in ``occurrences``. Any other repeated long line is its own template."""
    # Each line counts towards its template. Long lines are also counted as standalone passages.
    stack_expr = "stack(2, false, template_id, true, if(is_long, variant, NULL)) AS (is_passage, template_id)"
    lines = skew_aware_join(
        occurrences, assigned, "variant", "doc_id", "left"
    ).selectExpr("doc_id", "text_key", stack_expr)
    doc_freq = _document_frequency(
        lines.where("template_id IS NOT NULL"), "is_passage", "template_id"
    )
    min_documents = when(col("is_passage"), 2).otherwise(tree.min_documents)
    recurring = materialize(doc_freq.where(col("n_documents") >= min_documents))
    templates, passages = (
        recurring.where(condition).drop("is_passage")
        for condition in ("NOT is_passage", "is_passage")
    )
    template_variants = materialize(
        skew_aware_join(assigned, templates, "template_id", "variant")
    )
    covered = broadcast_if_small(template_variants.select("variant"))
    passage_variants = passages.withColumn("variant", col("template_id")).join(
        covered, "variant", "left_anti"
    )
    return template_variants.unionByName(passage_variants)


def find_boilerplate(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> Boilerplate:
    """Find the line templates that recur across the corpus. A line that repeats within one text counts once."""
    occurrences = _find_candidate_lines(docs, tree).withColumn(
        "original", lit(None).cast("long")
    )
    variant_tokens = _fetch_variant_tokens(docs, occurrences)
    assigned = _assign_templates(variant_tokens, tree)
    return Boilerplate(
        docs,
        occurrences,
        _recurring_variants(occurrences, assigned, tree),
        variant_tokens,
        assigned,
        tree,
    )
