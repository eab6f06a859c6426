"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

With a full vocabulary, similarity is dominated by language and topic rather than tone, so the vectors use only terms
associated with the toxic label. A term is a word or a stem; stems also match inflections and compounds that do not
appear in the examples. Document frequencies are computed over the whole corpus, the examples are broadcast as a
block-max index (see `block_max`), and the neighbour search is exact for every document.
"""

from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from reelmart.llm.arrays import flatten_lists
from reelmart.llm.batches import with_kernel_columns
from reelmart.llm.columns import evaluate_once, text_or_empty
from reelmart.llm.screening.neighbour_votes import (
    KnnClassifier,
    compute_tfidf,
    compute_tfidf_from_counts,
)
from reelmart.sources.scratch import Scratch, materialize

_CALIBRATION_STRIDE = 5
# Words are stemmed by truncating them to these lengths, which avoids language-specific rules.
_STEM_LENGTHS = (6, 5, 4)
_RESULT_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, similarity: double, toxic: int>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Classifier training settings. The broadcast index has at most `max_examples` * `max_terms` postings."""

    neighbours: int = 15
    # Maximum number of labelled documents, sampled by a hash of their ids.
    max_examples: int = 20_000
    max_terms: int = 1000
    # Number of words per toxic example that contribute their top term. A term qualifies if it is over `min_lift` times
    # as frequent in toxic examples as in others, with a log-likelihood ratio of at least `min_association` (p < 0.001).
    terms_per_example: int = 4
    min_lift: float = 8.0
    min_association: float = 10.83


def tokenize_words(text: Column) -> Column:
    """Split text into lower-case runs of letters and digits. Runs over 64 characters become several words."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]{1,64}"), 0)


def get_candidate_terms(word: Column) -> list[Column]:
    """Return the word and its stems (a prefix plus a hyphen), most specific first."""
    return [
        word,
        *(concat(substring(word, 1, length), lit("-")) for length in _STEM_LENGTHS),
    ]


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> DataFrame:
    """Return the integer `doc_id`, a toxicity `score` from 0 to 1 and its `evidence` for each row of `docs`.

    `labels` marks some ids as toxic (1) or not (0), and any of them may be used for training. The evidence lists the
    nearest examples by descending TF-IDF cosine similarity, with ties broken by ascending id. A score depends only on
    the text. A text with no vocabulary terms, such as a null or empty one, has no evidence and gets the toxicity rate
    of such texts as its score. If there are no labels, every score is 0.5.

    Null labels and labels with no matching document are ignored. An id with conflicting labels counts as toxic. If an
    id has several texts, its label applies to the first in sort order. Duplicate rows are preserved, and other columns
    are ignored.
    """
    corpus = docs.select(
        col(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
    )
    doc_labels = labels.select(
        col(doc_id).cast("long").alias("doc_id"),
        col(label).cast("boolean").alias("toxic"),
    )
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        examples = scratch.save(
            _sample_examples(corpus, doc_labels.dropna(), settings.max_examples)
        )
        vocabulary = _select_vocabulary(
            examples.filter("NOT calibrating"), settings, scratch
        )
        occurrences = materialize(
            corpus.select("doc_id", _encode_term_ids(vocabulary).alias("terms"))
        )
        idf = _compute_idf(occurrences, len(vocabulary) + 1)
        example_ids, classifier = _fit_classifier(
            examples, vocabulary, idf, settings.neighbours
        )

    model = docs.sparkSession.sparkContext.broadcast((idf, example_ids, classifier))
    return with_kernel_columns(
        occurrences, [occurrences.terms], partial(_score_batch, model), _RESULT_SCHEMA
    ).drop("terms")


def _sample_examples(
    corpus: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled texts, holding out about one in five for calibration."""
    labelled = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_key = pmod(xxhash64("doc_id"), lit(2**40)) / 2**40
    # Prefilter so that the final sort stays small regardless of the number of labels.
    candidates = labelled.filter(sample_key * labelled.count() < 2 * max_examples + 100)
    sampled = candidates.orderBy(sample_key, "doc_id").limit(max_examples)
    texts = (
        corpus.join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    return texts.withColumn(
        "calibrating", pmod(xxhash64("text"), lit(_CALIBRATION_STRIDE)) == 0
    )


def _select_vocabulary(
    examples: DataFrame, settings: ToxicitySettings, scratch: Scratch
) -> list[str]:
    """Build the vocabulary from the top terms of each toxic example, ordered by descending association.

    Keeping every term associated with the label would include every rare word of a heavily duplicated toxic text. A
    stem replaces a word only if its association is higher, so harmless words do not match merely because they share a
    prefix with one insult.
    """
    tokenized = examples.select(
        "doc_id", "toxic", array_distinct(tokenize_words(col("text"))).alias("words")
    )
    toxic_terms = scratch.save(_find_toxic_terms(tokenized, settings))

    doc_words = tokenized.filter("toxic").select(
        "doc_id", explode("words").alias("word")
    )
    candidates = doc_words.select(
        "*",
        posexplode(array(*get_candidate_terms(doc_words.word))).alias(
            "breadth", "term"
        ),
    )
    best_terms = (
        candidates.join(toxic_terms, "term")
        .groupBy("doc_id", "word")
        .agg(
            expr("max_by(term, struct(association, -breadth)) AS term"),
            F.max("association").alias("association"),
        )
    )
    sort_keys = [desc("association"), "term"]
    ranked = best_terms.withColumn(
        "place", row_number().over(Window.partitionBy("doc_id").orderBy(*sort_keys))
    )
    top_terms = (
        ranked.filter(ranked.place <= settings.terms_per_example)
        .select("term", "association")
        .distinct()
    )
    return [
        row.term
        for row in top_terms.orderBy(*sort_keys).limit(settings.max_terms).collect()
    ]


def _find_toxic_terms(examples: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Return each `term` from the examples' `words` that is associated with toxicity, with its `association` score.

    Words are aggregated before stemming, so each is stemmed once rather than once per example.
    """
    word_totals = (
        F.sum(when(col("toxic") == is_toxic, size("words")))
        for is_toxic in (True, False)
    )
    n_toxic, n_clean = examples.agg(*map(zeroifnull, word_totals)).first()
    words = examples.select("toxic", explode("words").alias("word"))
    word_counts = words.groupBy("word").agg(
        count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean")
    )
    terms = word_counts.withColumn(
        "term", explode(array_distinct(array(*get_candidate_terms(word_counts.word))))
    )
    term_counts = terms.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    high_lift = term_counts.filter(
        term_counts.toxic * float(n_clean)
        > settings.min_lift * term_counts.clean * n_toxic
    )
    scored = high_lift.select(
        "term",
        _log_likelihood_ratio(high_lift.toxic, high_lift.clean, n_toxic, n_clean).alias(
            "association"
        ),
    )
    return scored.filter(scored.association >= settings.min_association)


def _log_likelihood_ratio(
    toxic_count: Column, clean_count: Column, n_toxic: int, n_clean: int
) -> Column:
    """Compute Dunning's log-likelihood ratio from a term's counts in the toxic and clean examples."""

    def entropy(count_a: Column, count_b: Column) -> Column:
        xlogx_total, xlogx_a, xlogx_b = (
            n * log(greatest(n, lit(1))) for n in (count_a + count_b, count_a, count_b)
        )
        return xlogx_total - xlogx_a - xlogx_b

    label_entropy = entropy(lit(n_toxic), lit(n_clean))
    return 2 * (
        label_entropy
        - entropy(toxic_count, clean_count)
        - entropy(n_toxic - toxic_count, n_clean - clean_count)
    )


def _encode_term_ids(vocabulary: list[str]) -> Column:
    """Map each word of `text` to the vocabulary index of its highest-ranked term, dropping unmatched words.

    An extra term with id `len(vocabulary)` is added once per distinct matched word after the first. Cosine similarity
    ignores magnitude, so a text with one incidental match would otherwise look like a text with many.
    """
    vocabulary_array = lit(vocabulary).cast("array<string>")
    prefix_length = min(_STEM_LENGTHS)
    prefixes = sorted({term.removesuffix("-")[:prefix_length] for term in vocabulary})

    def in_vocabulary(word: Column) -> Column:
        # A single prefix lookup filters out almost every word.
        prefix_matches = substring(word, 1, prefix_length).isin(prefixes)
        return prefix_matches & reduce(
            or_, (term.isin(vocabulary) for term in get_candidate_terms(word))
        )

    def get_term_id(word: Column) -> Column:
        positions = array(
            *(
                array_position(vocabulary_array, term)
                for term in get_candidate_terms(word)
            )
        )
        return (array_min(array_remove(positions, 0)) - 1).cast("int")

    def encode_words(words: Column) -> Column:
        extra_terms = array_repeat(
            lit(len(vocabulary)), size(array_distinct(words)) - 1
        )
        return concat(transform(words, get_term_id), extra_terms)

    return evaluate_once(
        F.filter(tokenize_words(col("text")), in_vocabulary), encode_words
    )


def _compute_idf(occurrences: DataFrame, n_terms: int) -> np.ndarray:
    doc_frequencies = np.zeros(n_terms)
    for term_id, count in (
        occurrences.select(explode(array_distinct("terms")))
        .groupBy("col")
        .count()
        .collect()
    ):
        doc_frequencies[term_id] = count
    return 1 + np.log((1 + occurrences.count()) / (1 + doc_frequencies))


def _fit_classifier(
    examples: DataFrame, vocabulary: list[str], idf: np.ndarray, n_neighbours: int
) -> tuple[np.ndarray, KnnClassifier]:
    """Return the sorted example ids and a fitted classifier that indexes the examples in that order."""
    label_table = (
        examples.select("doc_id", "toxic", "calibrating").toArrow().sort_by("doc_id")
    )
    example_ids, is_toxic, is_calibration = (
        column.to_numpy() for column in label_table.columns
    )
    doc_terms = examples.select(
        "doc_id", explode(_encode_term_ids(vocabulary)).alias("term")
    )
    term_counts = (
        doc_terms.groupBy("doc_id", "term")
        .count()
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("term", "ascending")])
    )
    doc_ids, term_ids, counts = (column.to_numpy() for column in term_counts.columns)
    vectors = compute_tfidf_from_counts(
        np.searchsorted(example_ids, doc_ids), term_ids, counts, len(example_ids), idf
    )
    return example_ids, KnnClassifier(
        vectors, is_toxic.astype(np.int64), is_calibration, len(idf), n_neighbours
    )


def _score_batch(model: Broadcast, occurrences: pa.ListArray) -> tuple[list, list]:
    idf, example_ids, classifier = model.value
    term_ids, offsets = flatten_lists(occurrences)
    scores, evidence = [], []
    for vector in compute_tfidf(term_ids.to_numpy(), offsets, idf):
        score, indices, similarities = classifier.classify(*vector)
        scores.append(score)
        evidence_fields = (
            example_ids[indices].tolist(),
            similarities.tolist(),
            classifier.labels[indices].tolist(),
        )
        evidence.append(list(zip(*evidence_fields)))
    return scores, evidence
