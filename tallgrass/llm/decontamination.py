"""Find passages of test items in training documents with a positional index.

A test item is searched by its windows: every run of ``window`` consecutive
words (an item with fewer words is one window). The search goes from the rarest
words up:

1. Count how often each test word occurs in the whole corpus.
2. For every window pick its two rarest words. Store the postings (word,
   document, position) of the picked words: the positional index.
3. Shift each posting by its word's offset in the item. Where the lists of both
   words meet at the same shift, up to ``slop`` words apart, the item may lie
   there.
4. Compare those places with the document's words: a window that occurs word
   for word is a phrase match; one whose words all lie within the window's
   length plus ``slop`` on either side is a proximity match.

Everything is a DataFrame expression, so words never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallgrass.llm.storage import broadcast_up_to, broadcast_within, stored, unused_name
from tallgrass.llm.words import lower_word, raw_words

#: Test words and pairs of them are broadcast up to this many rows (some tens of MB); beyond it the joins shuffle.
BROADCAST_ROWS = 500_000


def test_windows(items: DataFrame, window: int) -> DataFrame:
    """(item, item_id, item_words, first, length): the windows of every item that has words.

    ``item`` numbers an item's text, since ids may repeat.
    """
    words = F.transform(raw_words(F.col("text")), lower_word)
    texts = items.select(F.col("item_id").cast("string").alias("item_id"), words.alias("item_words")).distinct()
    texts = texts.where(F.size("item_words") > 0).withColumn("item", F.xxhash64("item_id", "item_words"))
    length = F.least(F.size("item_words"), F.lit(window))
    return texts.select("item", "item_id", "item_words", length.alias("length"),
                        F.explode(F.sequence(F.lit(0), F.size("item_words") - length)).alias("first"))


def _occurrences(documents: DataFrame, words: DataFrame) -> DataFrame:
    """(doc_id, position, word) of the given words in all documents."""
    return (documents.select("doc_id", F.posexplode(raw_words(F.col("text"))).alias("position", "word"))
            .select("doc_id", "position", lower_word(F.col("word")).alias("word"))
            .join(broadcast_up_to(words, BROADCAST_ROWS), "word", "left_semi"))


def rarest_pairs(spark: SparkSession, documents: DataFrame, windows: DataFrame) -> DataFrame:
    """(item, offset_a, word_a, offset_b, word_b): the two rarest words of each window, rarest first.

    Neighbouring windows mostly share them, so there are far fewer pairs than windows.
    """
    places = windows.select("item", "first", F.posexplode(F.slice("item_words", F.col("first") + 1, F.col("length")))
                            .alias("place", "word"))
    places = stored(spark, places, "test-words")
    counts = _occurrences(documents, places.select("word").distinct()).groupBy("word").count()
    order = Window.partitionBy("item", "first").orderBy(F.coalesce("count", F.lit(0)), "word", "place")
    ranked = (places.join(counts, "word", "left").withColumn("rank", F.row_number().over(order)).where("rank <= 2")
              .groupBy("item", "first")
              .agg(F.sort_array(F.collect_list(F.struct("rank", F.expr("first + place").alias("offset"), "word"))).alias("rare")))
    a, b = F.col("rare")[0], F.element_at("rare", -1)
    return ranked.select("item", a["offset"].alias("offset_a"), a["word"].alias("word_a"),
                         b["offset"].alias("offset_b"), b["word"].alias("word_b")).distinct()


def positional_index(spark: SparkSession, documents: DataFrame, words: DataFrame) -> DataFrame:
    """The stored postings (word, doc_id, position) of ``words`` in all documents."""
    return stored(spark, _occurrences(documents, words), "postings")


def candidate_places(spark: SparkSession, index: DataFrame, pairs: DataFrame, slop: int) -> DataFrame:
    """(doc_id, item, shift): where both rare words of some window stand in place, up to ``slop`` words apart.

    ``shift`` is the document position at which the item's first word would stand.
    """
    def shifted(name: str) -> DataFrame:
        words = broadcast_up_to(pairs, BROADCAST_ROWS).withColumnRenamed(f"word_{name}", "word")
        return index.join(words, "word").select(
            "doc_id", "item", "offset_a", "offset_b", (F.col("position") - F.col(f"offset_{name}")).alias("shift"))

    first = shifted("a").withColumn("near", F.explode(F.sequence(F.col("shift") - slop, F.col("shift") + slop)))
    second = shifted("b").withColumnRenamed("shift", "near")
    same = [first[c].eqNullSafe(second[c]) for c in ("doc_id", "item", "offset_a", "offset_b", "near")]
    return stored(spark, first.join(second, same, "left_semi").select("doc_id", "item", "shift").distinct(), "places")


def _matches(words: Column, places: Column, window: int, slop: int) -> Column:
    """Windows found at the candidate places: array of (item_id, start, length, exact)."""
    def at_place(place: Column) -> Column:
        length = F.least(F.size(place["item_words"]), F.lit(window))

        def compare(first: Column) -> Column:
            start = place["shift"] + first
            sought = F.slice(place["item_words"], first + 1, length)
            exact = F.when(start >= 0, F.slice(words, F.greatest(start, F.lit(0)) + 1, length) == sought).otherwise(False)
            around = F.slice(words, F.greatest(start - slop, F.lit(0)) + 1, length + 2 * slop)
            near = F.size(F.array_except(sought, around)) == 0
            return F.struct(place["item_id"].alias("item_id"), start.alias("start"), length.alias("length"),
                            exact.alias("exact"), (exact | near).alias("found"))

        firsts = F.sequence(F.lit(0), F.size(place["item_words"]) - length)
        return F.filter(F.transform(firsts, compare), lambda match: match["found"])

    return F.flatten(F.transform(places, at_place))


def find_test_passages(spark: SparkSession, documents: DataFrame, items: DataFrame,
                       window: int = 10, slop: int = 2) -> DataFrame:
    """Documents with the test passages they hold.

    ``documents`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``. The result has a row for every document row, its own columns, and:

    - ``n_words``: words of the text (0 for a null text);
    - ``phrases``: array of (item_id, start, length), the windows that occur word
      for word, with the place of their first word;
    - ``near``: the same for windows found by proximity only.

    Existing columns of these names are replaced. Null texts and texts or items
    without words match nothing; a null item id stays null in the arrays.
    Documents that share an id are each compared by their own text. Case matters
    only beyond A-Z.
    """
    documents = documents.drop("n_words", "phrases", "near")
    of, places_of, matches_of = (unused_name(documents, name) for name in ("of", "places", "matches"))
    windows = stored(spark, test_windows(items, window), "test-windows")
    pairs = stored(spark, rarest_pairs(spark, documents, windows), "rare-pairs")
    rare_words = pairs.select(F.explode(F.array("word_a", "word_b")).alias("word")).distinct()
    index = positional_index(spark, documents, rare_words)
    places = candidate_places(spark, index, pairs, slop)
    texts = stored(spark, windows.where("first = 0").select("item", "item_id", "item_words"), "test-texts")
    by_document = stored(spark, (
        places.join(broadcast_within(texts), "item")
        .groupBy(F.col("doc_id").alias(of))
        .agg(F.collect_list(F.struct("shift", "item_id", "item_words")).alias(places_of))), "places-by-document")
    joined = documents.join(broadcast_within(by_document), documents["doc_id"].eqNullSafe(F.col(of)), "left").drop(of)
    # Binding the words to a lambda's variable splits the text once, not once per comparison.
    words = F.array(F.transform(raw_words(F.col("text")), lower_word))
    matches = F.when(F.col(places_of).isNotNull(), F.flatten(F.transform(
        words, lambda bound: _matches(bound, F.col(places_of), window, slop))))

    def span(match: Column) -> Column:
        return F.struct(*[match[c].alias(c) for c in ("item_id", "start", "length")])

    return (joined.withColumn("n_words", F.size(raw_words(F.col("text"))))
            .withColumn(matches_of, matches)
            .withColumn("phrases", F.transform(F.filter(matches_of, lambda m: m["exact"]), span))
            .withColumn("near", F.transform(F.filter(matches_of, lambda m: ~m["exact"]), span))
            .drop(places_of, matches_of))


def hit_words(phrases: Column) -> Column:
    """How many words of the document lie inside a phrase match; overlaps count once."""
    positions = F.flatten(F.transform(phrases, lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1)))
    return F.coalesce(F.size(F.array_distinct(positions)), F.lit(0))
