import hashlib
import json
import random
import re
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow.orc
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, spark_partition_id
from xxhash import xxh64_intdigest

from reelmart.llm import plans
from reelmart.llm.arrays import lengths_to_offsets
from reelmart.llm.plans import BYTE_TOKENIZER, WORD_TOKENIZER
from reelmart.llm.tokens import bpe
from reelmart.llm.tokens.attribution import (
    ATTRIBUTION_RULES,
    count_tokens,
    join_fields,
    split_sections,
)
from reelmart.llm.tokens.pieces import tokenizer_path
from reelmart.llm.tokens.rank_array import SHORT_WORD_LENGTH, MergeTable
from reelmart.llm.tokens.store import (
    OrcLayout,
    read_manifest,
    read_token_store,
    write_token_store,
)
from tests.llm.corpora import (
    TEXTS,
    assert_extra_columns_preserved,
    read_corpus_documents,
    library_tokenizer,
    random_text,
    with_colliding_columns,
)
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_df,
    settings,
    collect_tuples,
)

FRAGMENTS = [
    *" \n\t.,'!sAZ19é\u0301Σİ\u00a0\u2003\u3000\x85\x1c\0«—中😀",
    "  ",
    "the",
    "'ll",
    "aaaa",
    "<|endoftext|>",
]


def fuzz_texts(count):
    """Generate random texts designed to cover every pair of adjacent character classes."""
    rng = random.Random(count)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(count)]


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    rng, merges = random.Random(1), {}
    while len(merges) < 40:
        merges.setdefault(
            (rng.randrange(3 + len(merges)), rng.randrange(3 + len(merges) // 2)),
            3 + len(merges),
        )

    def merge_brute_force(word):
        while candidates := [
            (merges[pair], pos)
            for pos, pair in enumerate(pairwise(word))
            if pair in merges
        ]:
            merged_id, pos = min(candidates)
            word = [*word[:pos], merged_id, *word[pos + 2 :]]
        return word

    words = [
        rng.choices(range(rng.randint(1, 3)), k=length % (2 * SHORT_WORD_LENGTH))
        for length in range(400)
    ]
    table = MergeTable([(*pair, merged_id) for pair, merged_id in merges.items()])
    ids, offsets = table.merge(
        np.array(sum(words, [])), lengths_to_offsets([len(word) for word in words])
    )
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        merge_brute_force(word) for word in words
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_encoding_and_decoding_match_reference_tokenizer_on_fuzzed_texts(spark, name):
    unicode_sample = "".join(
        chr(code) for code in range(0, 0x20000, 3) if not 0xD800 <= code < 0xE000
    )
    tokenizer = library_tokenizer(name)
    docs = list(enumerate([*fuzz_texts(3000), unicode_sample]))
    input_df = with_colliding_columns(
        make_df(spark, TEXTS, docs), "TOKEN_IDS", "decoded"
    ).coalesce(1)
    decoded_df = bpe.decode(
        bpe.encode(input_df, tokenizer_path(name)), tokenizer_path(name)
    )
    encoded_docs = [
        tokenizer.encode(text, add_special_tokens=False).ids for _, text in docs
    ]
    expected = [
        (ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in encoded_docs
    ]
    assert collect_tuples(decoded_df.select("token_ids", "decoded")) == expected
    assert name == WORD_TOKENIZER or [text for _, text in expected] == [
        text for _, text in docs
    ]
    assert_extra_columns_preserved(decoded_df)


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    partial_emoji_id = library_tokenizer(BYTE_TOKENIZER).encode("😀").ids[0]
    input_df = make_df(
        spark,
        "token_ids array<int>",
        [(None,), ([64, None, -1, 10**6, 65, partial_emoji_id],)],
    )
    assert collect_tuples(
        bpe.decode(input_df, tokenizer_path(BYTE_TOKENIZER)).select("decoded")
    ) == [("",), ("ab\ufffd",)]


def test_other_tokenizers_encode_unsplit_text_or_are_rejected(spark, tmp_path):
    config = json.loads(library_tokenizer(BYTE_TOKENIZER).to_str())
    path = tmp_path / "spaced.json"
    config["pre_tokenizer"]["add_prefix_space"] = True
    path.write_text(json.dumps(config))
    input_df = make_df(spark, TEXTS, [(1, "One,two.\nThree")])
    assert (
        bpe.encode(input_df, str(path)).first().token_ids
        == library_tokenizer(str(path)).encode("One,two.\nThree").ids
    )

    config["model"]["dropout"] = 0.1
    path.write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(input_df, str(path))


def test_round_trip_report_matches_reference_tokenizer(spark, corpus):
    tokenizer = library_tokenizer(WORD_TOKENIZER)
    expected = []
    for doc_id, text in read_corpus_documents(corpus):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(
                    hashlib.sha256(data).hexdigest()
                    for data in (pack_token_ids(ids), decoded)
                ),
            )
        )
    assert_same_rows(plans.bpe_round_trip(spark, corpus), expected)


def count_tokens_brute_force(tokenizer, sections, rule):
    """Return total, boundary-crossing and per-section token counts by looking up each character's section."""
    char_to_section = [index for index, text in enumerate(sections) for _ in text]
    counts, n_crossing = [0] * len(sections), 0
    for start, end in tokenizer.encode(
        "".join(sections), add_special_tokens=False
    ).offsets:
        section_ids = char_to_section[start:end]
        counts[
            {"first_character": section_ids[0], "last_character": section_ids[-1]}.get(
                rule, max(section_ids, key=section_ids.count)
            )
        ] += 1
        n_crossing += section_ids[0] != section_ids[-1]
    return sum(counts), n_crossing, counts


@pytest.mark.parametrize(
    ("name", "rule"),
    [
        *((BYTE_TOKENIZER, rule) for rule in ATTRIBUTION_RULES),
        (WORD_TOKENIZER, ATTRIBUTION_RULES[0]),
    ],
)
def test_tokens_are_attributed_to_sections_by_rule(spark, name, rule):
    rng = random.Random(2)
    tokenizer = library_tokenizer(name)
    docs = []
    for text in [
        *fuzz_texts(300),
        *["information about international relationships"] * 50,
    ]:
        boundaries = sorted(rng.choices(range(len(text) + 1), k=rng.randint(0, 12)))
        docs.append(
            [text[start:end] for start, end in pairwise([0, *boundaries, len(text)])]
        )
    schema = "parts array<struct<name: string, text: string>>"
    input_df = make_df(
        spark,
        schema,
        [
            (None,),
            ([None],),
            *(([("part", text or None) for text in doc],) for doc in docs),
        ],
    )
    counts_df = count_tokens(
        input_df.coalesce(1), col("parts"), tokenizer_path(name), rule=rule
    )
    expected = [
        count_tokens_brute_force(tokenizer, doc, rule) for doc in [[], [""], *docs]
    ]
    assert (
        collect_tuples(
            counts_df.selectExpr(
                "n_tokens", "n_crossing", "sections.n_tokens AS counts"
            )
        )
        == expected
    )


def test_fields_are_tokenized_as_one_document(spark):
    input_df = with_colliding_columns(
        make_df(
            spark, "title string, note string, body string", [("Café", None, "is open")]
        ),
        "sections",
    )
    counts_df = count_tokens(
        input_df,
        join_fields(["title", "note", "body"], " "),
        tokenizer_path(BYTE_TOKENIZER),
    )
    # The tokens are C, af, é, a space, " is" and " open".
    expected_sections = [
        ("title", 0, 5, 4, 0),
        ("note", 5, 6, 0, 0),
        ("body", 6, 13, 2, 1),
    ]
    assert [
        tuple(section) for section in counts_df.first().sections
    ] == expected_sections
    assert_extra_columns_preserved(counts_df)
    assert input_df.select(split_sections("body").text).first()[0] == ["is open"]


def test_token_report_matches_reference_tokenizer(spark, corpus):
    tokenizer = library_tokenizer(BYTE_TOKENIZER)
    expected = []
    for doc_id, text in read_corpus_documents(corpus):
        sentences = re.findall(r"[^.!?\n]+[.!?\s]*|[.!?\s]+", text or "", re.ASCII)
        expected.append(
            (doc_id, *count_tokens_brute_force(tokenizer, sentences, "largest_overlap"))
        )
    report_df = plans.token_counts(spark, corpus)
    assert_same_rows(
        report_df.selectExpr(
            "doc_id", "n_tokens", "n_crossing", "sections.n_tokens AS counts"
        ),
        expected,
    )


def test_stored_tokens_match_reference_tokenizer(spark, corpus):
    def store_sort_key(row):
        return (
            row[0] is not None,
            row[0] or 0,
            xxh64_intdigest((row[1] or "").encode(), 42) ^ 2**63,
        )

    tokenizer = library_tokenizer(BYTE_TOKENIZER)
    docs = sorted(read_corpus_documents(corpus), key=store_sort_key)
    encoded_docs = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in docs
    ]
    start_offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row[0], start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for row, ids, start in zip(docs, encoded_docs, start_offsets)
    ]
    assert_same_rows(plans.token_store_round_trip(spark, corpus), expected)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Write a token store of 12,000 documents with even IDs, in three shards with small ORC stripes."""
    path = str(tmp_path_factory.mktemp("tokens") / "store")
    docs_df = make_df(
        spark,
        TEXTS,
        [(i * 7919 % 12_000 * 2, random_text(i % 50, 30)) for i in range(12_000)],
    )
    docs_df = with_colliding_columns(docs_df, "shard")
    layout = OrcLayout(stripe_bytes=2**16, bloom_false_positives=0.001)
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        write_token_store(
            docs_df, path, tokenizer_path(BYTE_TOKENIZER), end_id=50256, layout=layout
        )
    return path


def test_offsets_are_contiguous_across_shards_and_file_splits(spark, store):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        stored_df = read_token_store(spark, store).withColumn(
            "task", spark_partition_id()
        )
        rows = sorted(
            collect_tuples(
                stored_df.selectExpr("doc_id", "start", "size(token_ids)", "task")
            )
        )
    assert [row[0] for row in rows] == list(range(0, 24_000, 2))
    assert [row[1] for row in rows] == list(
        accumulate((row[2] for row in rows[:-1]), initial=0)
    )
    assert len({row[3] for row in rows}) > read_manifest(spark, store).count() == 3


def test_orc_files_are_sorted_by_id_with_multiple_indexed_stripes(store):
    files = [
        pyarrow.orc.ORCFile(path)
        for path in sorted(Path(store, "tokens").glob("*.orc"))
    ]
    assert all(
        file.nstripes > 1
        and file.row_index_stride == 1000
        and file.file_version == "0.12"
        for file in files
    )
    assert [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ] == list(range(0, 24_000, 2))


@pytest.mark.parametrize(("doc_id", "most_rows_read"), [(5000, 1000), (5001, 0)])
def test_lookup_prunes_row_groups_by_min_max_and_bloom_filter(
    spark, store, doc_id, most_rows_read
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = read_token_store(spark, store).filter(col("doc_id") == doc_id)
        assert f"EqualTo(doc_id,{doc_id})" in executed_plan(result_df)
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        bool(most_rows_read)
        <= scan.metrics().apply("numOutputRows").value()
        <= most_rows_read
    )


def test_existing_store_is_not_overwritten(spark, store):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            make_df(spark, TEXTS, []), store, tokenizer_path(BYTE_TOKENIZER), end_id=0
        )
