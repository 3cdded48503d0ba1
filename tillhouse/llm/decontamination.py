"""Detect benchmark items in documents, including copies with different numbers, names or units.

Both sides are normalized to templates that replace those words with typed placeholders. Matching
template windows are found by joining on their hashes, and the slot values are then validated: a
value that the item uses twice must have the same replacement both times. Only built-in SQL
functions are used.

Corpus windows are prefiltered with a Bloom filter of the benchmark windows before any shuffle. The
windows that a document shares with the benchmark form its excerpt, and excerpts are deduplicated
before being joined to the items. This avoids join fan-out on text common to many documents and
many items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    flatten,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.functions.columns import select_with_pushdown_barrier
from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    annotate,
    checkpoint_to_parquet,
    texts,
    text_or_empty,
)
from tillhouse.operators.joins import lookup, bloom_semi_join

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words.
ONES = "one two three four five six seven eight nine".split()
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
SCALES = "dozen hundred thousand million billion".split()
NUMBER_WORDS = ["zero", *ONES, *TEENS, *TENS, *SCALES]

# A word is either a complete number, such as "1,450.5", "3 million" or "two hundred and forty-one",
# or a run of letters. Other punctuation and whitespace are ignored.
_LETTER = r"[\p{L}\p{M}]"
_FIGURES = r"[0-9]++(?:[.,][0-9]++){0,8}"
_ONE, _TEEN, _TEN, _SCALE = (
    f"(?i:{'|'.join(words)})(?!{_LETTER})" for words in (ONES, TEENS, TENS, SCALES)
)
_SPELLED_NUMBER = f"(?=[efnostEFNOST])(?:{_TEN}(?:[ -]{_ONE})?|{_TEEN}|{_ONE})"
_SCALE_SUFFIX = f" {_SCALE}(?: (?i:and )?{_SPELLED_NUMBER})?"
WORD_PATTERN = f"(?:{_FIGURES}|{_SPELLED_NUMBER})(?:{_SCALE_SUFFIX}){{0,8}}|{_LETTER}++"

# Units of length, mass, volume, time, money and more: abbreviations and irregular forms first, then
# regular nouns.
UNIT_FORMS = "mm cm km ft foot feet inch inches mg kg lb lbs oz ml sec min hr hrs mph kph usd eur"
UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart
    gallon second minute hour day week month year cent dollar euro percent degree watt volt joule
"""
UNIT_WORDS = UNIT_FORMS.split() + [
    noun + s for noun in UNIT_NOUNS.split() for s in ("", "s")
]

# English pronouns that can change along with a name. Templates map them all to the same token.
PRONOUNS = "he him his himself she her hers herself".split()
ANY_PRONOUN = "s/he"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_words: int = 13,
    min_literals: int = 4,
) -> DataFrame:
    """Flag documents that contain an item from ``benchmark`` (columns ``item_id`` and ``text``).

    A document contains an item if matching windows cover at least ``min_words`` of the item's
    words, or all of a shorter item. A window with fewer than ``min_literals`` literal words is too
    generic as a template and must match verbatim. Items with fewer words than that are ignored.
    Pronouns may change with a substituted name, and a unit's plural with a substituted number. A
    number counts as one word however it is written, and copies are detected in upper, lower or
    title case.

    Adds ``contaminated``, ``n_items`` and, for the item with the most ``matched_words`` (ties go to
    the smallest id), ``item_id`` and ``reparameterised``: whether the document has different slot
    values. Items with identical text are deduplicated, keeping the smallest id.

    Null and empty texts match nothing and are marked clean. Items with a null id still count. Long
    texts are searched in full, and duplicate rows get the same result. Documents with a null id are
    dropped, and other columns are preserved unless an output column has the same name. An empty
    input returns no rows, and an empty benchmark marks all documents clean.
    """
    item_windows = checkpoint_to_parquet(
        _build_item_windows(benchmark, window_size, min_literals), "benchmark"
    )
    widths = item_windows.agg(collect_set(size("item_words"))).first()[0]
    templates = _build_templates(
        texts(docs).withColumn("with_names", lit(True)), *DOCUMENT_KEY
    )
    doc_windows = _build_windows(
        templates, lit(sorted(widths) or [window_size]), min_literals
    )
    shared_windows = checkpoint_to_parquet(
        _with_excerpt_digest(bloom_semi_join(doc_windows, item_windows, ["key"])),
        "excerpts",
    )
    excerpt_matches = _match_benchmark_items(
        shared_windows.drop(*DOCUMENT_KEY).distinct(), item_windows, min_words
    )
    doc_excerpts = shared_windows.select(*DOCUMENT_KEY, "excerpt").distinct()
    doc_matches = lookup(doc_excerpts, excerpt_matches, ["excerpt"], "inner").drop(
        "excerpt"
    )
    return annotate(docs, doc_matches).withColumns(
        {
            "contaminated": col("n_items").isNotNull(),
            "n_items": coalesce("n_items", lit(0)),
            "matched_words": coalesce("matched_words", lit(0)),
            "reparameterised": coalesce("reparameterised", lit(False)),
        }
    )


def _build_templates(df: DataFrame, *keep: str) -> DataFrame:
    """Tokenize each text into lowercase ``words`` and a matching ``template`` with placeholders.

    Any mixed-case word is treated as a name. That includes the first word of a sentence, which is
    harmless: it becomes a slot that a copy fills with the same value.
    """

    def to_template_token(raw: Column, lowered: Column) -> Column:
        is_mixed_case = (raw != lowered) & (raw != upper(raw))
        starts_with_digit = raw < ":"
        is_compound = raw.contains(" ") | raw.contains("-")
        unit_or_pronoun = when(lowered.isin(UNIT_WORDS), UNIT).when(
            lowered.isin(PRONOUNS), ANY_PRONOUN
        )
        # Most words are in none of the lists, so rule them out with a single lookup.
        return (
            when(
                lowered.isin(NUMBER_WORDS + UNIT_WORDS + PRONOUNS),
                unit_or_pronoun.otherwise(NUMBER),
            )
            .when(starts_with_digit | is_compound, NUMBER)
            .when(is_mixed_case & col("with_names"), NAME)
            .otherwise(lowered)
        )

    raw_words = regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("written")
    df = select_with_pushdown_barrier(df, *keep, "with_names", raw_words)
    df = select_with_pushdown_barrier(
        df, "*", transform("written", lambda word: lower(word)).alias("words")
    )
    template = zip_with("written", "words", to_template_token).alias("template")
    return select_with_pushdown_barrier(df, *keep, "words", template)


def _build_windows(
    templates: DataFrame, widths: Column, min_literals: int
) -> DataFrame:
    """Return one row per sliding window of each width, with its ``position`` and join ``key``."""
    position = col("position")
    width = col("width")
    is_literal = transform(
        "template", lambda word: (~word.startswith("<")).cast("byte")
    )
    words, template, literal_flags = (
        F.slice(name, position, width) for name in ("words", "template", "is_literal")
    )
    has_enough_literals = (
        size(array_remove(literal_flags, lit(0).cast("byte"))) >= min_literals
    )
    key = when(has_enough_literals, xxhash64(template)).otherwise(xxhash64(words))
    return (
        templates.withColumns({"is_literal": is_literal, "width": explode(widths)})
        .filter(size("words") >= width)
        .withColumn("position", explode(sequence(lit(1), size("words") - width + 1)))
        .withColumns({"key": key, "words": words, "template": template})
        .drop("is_literal", "width")
    )


def _build_item_windows(
    benchmark: DataFrame, window_size: int, min_literals: int
) -> DataFrame:
    """Build the windows of each distinct item. Each window is also emitted with names as literals,
    because no names are detected in an all-lowercase or all-uppercase copy. Each is also keyed on
    its exact words, because every word in a title-case copy looks like a name."""
    items = (
        benchmark.groupBy(text_or_empty().alias("text"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumns(
            {"item": xxhash64("text"), "with_names": explode(lit([True, False]))}
        )
    )
    templates = _build_templates(items, "item", "item_id").withColumn(
        "length", size("words")
    )
    templates = templates.filter(col("length") >= max(min_literals, 1))
    windows = _build_windows(
        templates, array(least("length", lit(window_size))), min_literals
    )
    column_renames = {
        name: f"item_{name}" for name in ("position", "words", "template")
    }
    keys = explode(array("key", xxhash64("words")))
    return windows.withColumn("key", keys).distinct().withColumnsRenamed(column_renames)


def _with_excerpt_digest(windows: DataFrame) -> DataFrame:
    """Make positions relative to each document's first window, and add ``excerpt``: a 128-bit
    digest of all its windows that does not depend on where in the text the excerpt starts.
    """
    by_document = Window.partitionBy(*DOCUMENT_KEY)
    hashes = (xxhash64(lit(seed), "position", "words", "template") for seed in (0, 1))
    return (
        windows.distinct()
        .withColumn("position", col("position") - F.min("position").over(by_document))
        .withColumn("excerpt", struct(*(bit_xor(h).over(by_document) for h in hashes)))
    )


def _match_benchmark_items(
    excerpts: DataFrame, item_windows: DataFrame, min_words: int
) -> DataFrame:
    """Return the matched item count and the best match for each excerpt that contains an item.

    Neither side is broadcast, because the windows are far larger than their source files.
    """
    candidates = excerpts.join(item_windows.hint("merge"), "key")
    sort_key = struct(
        (-col("matched_words")).alias("negated"), "item_id", "reparameterised"
    )
    return (
        _coverage(candidates.filter("template = item_template OR words = item_words"))
        .filter(col("matched_words") >= least("length", lit(min_words)))
        .groupBy("excerpt")
        .agg(count("*").alias("n_items"), F.min(sort_key).alias("best"))
        .selectExpr(
            "excerpt",
            "n_items",
            "best.item_id",
            "-best.negated matched_words",
            "best.reparameterised",
        )
    )


def _coverage(matches: DataFrame) -> DataFrame:
    """Count the item words covered by valid windows, per excerpt and item.

    Windows with the same relative offset form one occurrence of the item, so array sizes are
    bounded by the item's length. If an occurrence has inconsistent slot values, only its verbatim
    windows are valid.
    """
    group_cols = ["excerpt", "item", "item_id", "length"]
    covered = sequence("item_position", col("item_position") + size("words") - 1)
    bindings = arrays_zip(
        col("template").alias("kind"),
        col("item_words").alias("old"),
        col("words").alias("new"),
    )
    occurrences = matches.groupBy(
        *group_cols, col("position") - col("item_position")
    ).agg(
        _array_union_agg(covered).alias("covered"),
        _array_union_agg(when(col("words") == col("item_words"), covered)).alias(
            "verbatim"
        ),
        _array_union_agg(
            F.filter(bindings, lambda slot: slot["kind"].startswith("<"))
        ).alias("slots"),
    )
    is_consistent = _is_consistent_mapping(col("slots"))
    has_substitutions = exists("slots", lambda slot: slot["old"] != slot["new"])
    valid_positions = when(is_consistent, col("covered")).otherwise(col("verbatim"))
    return occurrences.groupBy(*group_cols).agg(
        size(_array_union_agg(valid_positions)).alias("matched_words"),
        bool_or(is_consistent & has_substitutions).alias("reparameterised"),
    )


def _is_consistent_mapping(slots: Column) -> Column:
    """Check that each item value has a single replacement and that distinct names stay distinct."""

    def singularize_unit(slot: Column) -> Column:
        singular = regexp_replace(slot["new"], "s$", "")
        return slot.withField(
            "new", when(slot["kind"] == UNIT, singular).otherwise(slot["new"])
        )

    replacements = array_distinct(transform(slots, singularize_unit))
    names = F.filter(slots, lambda slot: slot["kind"] == NAME)
    return _all_distinct(replacements["old"]) & _all_distinct(names["new"])


def _all_distinct(values: Column) -> Column:
    return size(array_distinct(values)) == size(values)


def _array_union_agg(array_col: Column) -> Column:
    """Aggregate a group's arrays into one array of distinct elements."""
    return array_distinct(flatten(collect_set(array_col)))
