"""Tests for the language and toxicity models: brute-force inference, accuracy and edge cases."""

import itertools
import pickle
import tracemalloc
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import jobs
from skyledger.llm.crf import forward_backward
from skyledger.llm.language import fit_language_model, identify_languages
from skyledger.llm.lexicon import NUM_FREQUENCY_BANDS, build_lexicon
from skyledger.llm.sampling import balanced_sample
from skyledger.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from skyledger.llm.words import subword_features
from tests.brute_force import group_by_key
from tests.support import final_plan, collect_rows

# Synthetic test sentences.
ENGLISH = "the weather was nice and we walked through the little town with our friends"
GERMAN = (
    "das Wetter war schön und wir gingen mit unseren Freunden durch die kleine Stadt"
)
RUSSIAN = "погода была хорошая и мы гуляли по маленькому городу с друзьями"


def texts(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "doc_id bigint, text string")
    return df.selectExpr(
        "*", "'old' AS score", "'old' AS toxicity", "1 AS label", "2 AS id"
    )


def test_subword_features_include_all_ngrams_of_each_letter_run():
    features = subword_features(
        pa.array(["abc", "ABC!", "12", "a-bc", "İ"]), range(1, 5), 22
    )
    lowercase, uppercase, numeric, hyphenated, _ = (sorted(bag) for bag in features)
    assert lowercase == uppercase and numeric == []
    assert len(lowercase) == len(
        "a b c <a ab bc c> <ab abc bc> <abc abc> whole".split()
    )
    assert len(hyphenated) == len(
        "a <a a> <a> whole b c <b bc c> <bc bc> <bc> whole".split()
    )


def test_balanced_sample_is_bounded_and_keeps_rare_labels(spark):
    df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 20 THEN 1 WHEN id > 99 THEN 0 END"
    )
    sample = balanced_sample(df.toDF("id", "label"), 200, 0)
    counts = dict(sample.groupBy("label").count().collect())
    assert (
        counts.keys() == {0, 1}
        and counts[1] >= 17
        and 150 < counts[0] + counts[1] <= 200
    )


class TestLanguages:
    @pytest.fixture(scope="class")
    @classmethod
    def model(cls, spark):
        rows = [
            (1, ENGLISH, "en"),
            (2, GERMAN, "de"),
            (3, RUSSIAN, "ru"),
            (None, GERMAN, "de"),
        ]
        rows += [(4, None, "xx"), (5, "123", "yy"), (6, "words", None)]
        return fit_language_model(
            spark.createDataFrame(rows, ["doc_id", "text", "lang"])
        )

    def test_forward_backward_matches_brute_force(self):
        rng = np.random.default_rng(0)
        lengths = np.array([3, 0, 1, 4, 3])
        scores = rng.normal(size=(lengths.sum(), 3))
        transitions = rng.normal(size=(3, 3))
        marginals = np.zeros_like(scores)
        transition_counts = np.zeros((3, 3))
        for start, length in zip(np.cumsum(lengths) - lengths, lengths):
            paths = [
                np.array(path, int)
                for path in itertools.product(range(3), repeat=length)
            ]
            idx = np.arange(start, start + length)
            weights = np.exp(
                [scores[idx, p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths]
            )
            for path, probability in zip(paths, weights / weights.sum()):
                marginals[idx, path] += probability
                np.add.at(transition_counts, (path[:-1], path[1:]), probability)
        actual = forward_backward(scores, lengths, transitions)
        np.testing.assert_allclose(actual[0], marginals)
        np.testing.assert_allclose(actual[1], transition_counts)

    def test_held_out_accuracy(self, spark, corpus_dir, documents):
        result = jobs.document_languages(spark, corpus_dir)
        assert final_plan(result).count("label_words") == 1
        rows = result.collect()
        assert sorted(row.doc_id for row in rows) == sorted(documents)
        assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows)
        assert all(0 <= row.score <= 1 for row in rows)
        correct = [
            row.lang_pred == documents[row.doc_id]["lang"]
            for row in rows
            if row.held_out
        ]
        assert np.mean(correct) >= 0.97

    def test_lexicon_keeps_words_meeting_frequency_threshold(self, spark):
        rows = [
            ("en", "The, the (die) rare"),
            ("en", "THE die 12"),
            ("de", "die Bär! bär die"),
        ]
        rows += [("de", ""), ("de", "x" * 100), ("xx", "rare rare"), (None, "rare")]
        labelled_df = spark.createDataFrame(rows, ["label", "text"])
        query_words = pa.array(["«Die»", "rare", "BÄR", "", "the"])

        lexicon = build_lexicon(labelled_df, ["de", "en", "ru"], most=3)
        assert lexicon.words.to_pylist() == ["bär", "die", "the"]
        lang_ids = [
            list(entries // NUM_FREQUENCY_BANDS)
            for entries in lexicon.look_up(query_words)
        ]
        assert lang_ids == [[0, 1], [], [0], [], [1]]
        assert (
            list(build_lexicon(labelled_df, ["ru"], most=3).look_up(query_words).sizes)
            == [0] * 5
        )

    def test_lexicon_labels_words_missing_from_training_sample(self, spark):
        # Use synthetic single-character words so that no two of them share an n-gram.
        rows = [(i, f"{chr(0x4E00 + i)} " * 3, "ab"[i % 2]) for i in range(400)]
        docs = spark.createDataFrame(rows, ["doc_id", "text", "lang"])
        result = identify_languages(docs, fit_language_model(docs, max_rows=40))
        assert result.where("lang_pred != lang").count() == 0

    def test_detects_code_switching_at_word_level(self, spark, model):
        mixed = "we walked through the town , wir gingen durch die Stadt мы гуляли with our friends"
        (row,) = identify_languages(texts(spark, [mixed]), model).collect()
        assert [span.lang for span in row.lang_spans] == ["en", "de", "ru", "en"]
        assert [tuple(span[:2]) for span in row.lang_spans[2:]] == [(11, 2), (13, 3)]
        assert (row.lang_pred, row.score) == ("en", pytest.approx(8 / 15, abs=0.05))

    def test_edge_case_rows(self, spark, model):
        values = [
            None,
            "",
            " 12 ?! ",
            "Stadt",
            "Stadt",
            f"{ENGLISH} " * 900 + f"{GERMAN} " * 3000,
        ]
        rows = (
            identify_languages(texts(spark, values), model).orderBy("doc_id").collect()
        )
        assert [row.lang_pred for row in rows] == ["und"] * 3 + ["de"] * 3
        assert [(row.score, row.lang_spans, row.id) for row in rows[:3]] == [
            (0.0, [], 2)
        ] * 3
        assert identify_languages(texts(spark, []), model).count() == 0

    def test_empty_training_set_predicts_undetermined(self, spark):
        model = fit_language_model(texts(spark, []).selectExpr("*", "'en' AS lang"))
        result = identify_languages(texts(spark, ["words"]), model)
        assert collect_rows(result.select("lang_pred", "score", "lang_spans")) == [
            ("und", 0.0, [])
        ]


class TestToxicity:
    @staticmethod
    def labels(spark, rows):
        return spark.createDataFrame(rows, "doc_id bigint, toxic int")

    @pytest.fixture(scope="class")
    @classmethod
    def model(cls, spark):
        # Synthetic texts; every fourth one contains an insult.
        rng = np.random.default_rng(0)
        values = [" ".join(rng.choice(ENGLISH.split(), 12)) for _ in range(80)]
        insults = ["nincompoop", "dunderhead"]
        values[::4] = [f"{text} {rng.choice(insults)}" for text in values[::4]]
        label_rows = [(i, int(i % 4 == 0)) for i in range(80)]
        label_rows += [(80, 0), (1, None), (None, 1), (0, 1)]
        return fit_toxicity_model(
            texts(spark, [*values, None]), cls.labels(spark, label_rows)
        )

    def test_held_out_accuracy(self, spark, supplied):
        labels = pq.read_table(
            f"{supplied('sf0.1')}/labels.parquet", columns=["doc_id", "toxic"]
        )
        toxic = dict(collect_rows(labels))
        rows = jobs.document_toxicity(spark, supplied("sf0.1")).collect()
        assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
        assert all(
            0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
        )
        flagged = group_by_key(
            (toxic.get(row.doc_id), row.predicted) for row in rows if row.held_out
        )
        assert np.mean(flagged[0]) <= 0.01 and np.mean(flagged[1]) >= 0.9

    def test_learns_hundreds_of_insults_in_high_and_low_resource_languages(self, spark):
        # Synthetic languages and insults: random words in three alphabets.
        languages = [("a", 200, 12), ("а", 70, 6), ("α", 30, 4)]
        rng = np.random.default_rng(0)
        train_rows = []
        test_rows = []
        for first_letter, num_insults, num_examples in languages:
            letters = rng.integers(
                ord(first_letter), ord(first_letter) + 24, (num_insults + 100, 8)
            )
            words = ["".join(map(chr, word)) for word in letters]
            for insult, toxic in itertools.product(words[:num_insults], (0, 1)):
                for rows in [train_rows] * num_examples + [test_rows]:
                    tokens = [
                        *rng.choice(words[num_insults:], 12 - toxic),
                        *[insult] * toxic,
                    ]
                    rows.append((len(rows), " ".join(tokens), first_letter, toxic))
        columns = ["doc_id", "text", "lang", "toxic"]
        docs = spark.createDataFrame(train_rows, columns)
        model = fit_toxicity_model(docs, docs)
        rows = score_toxicity(
            spark.createDataFrame(test_rows, columns), model
        ).collect()
        flagged = group_by_key(
            ((row.lang, row.toxic), row.toxicity >= 0.5) for row in rows
        )
        for first_letter, num_insults, _ in languages:
            assert (sum(flagged[first_letter, 0]), sum(flagged[first_letter, 1])) == (
                0,
                num_insults,
            )

    def test_every_ngram_is_embedded_regardless_of_batch_size(self, spark, monkeypatch):
        values = [ENGLISH, GERMAN, RUSSIAN, f"{ENGLISH} dunderhead"]
        docs = texts(spark, values)
        labels_df = self.labels(spark, [(0, 0), (1, 0), (2, 1), (3, 1)])
        baseline = fit_toxicity_model(docs, labels_df)
        monkeypatch.setattr("skyledger.llm.toxicity.SLICE_BYTES", 50)
        batched = fit_toxicity_model(docs, labels_df)
        ngrams = subword_features(
            pa.array(" ".join(values).split()), range(3, 9), 22
        ).items
        for model in baseline, batched:
            assert (
                set(model.subwords) == set(ngrams)
                and model.embeddings.any(axis=1).all()
            )
        np.testing.assert_allclose(
            batched.log_odds()[0], baseline.log_odds()[0], atol=0.01
        )

    def test_large_model_fits_and_scores_without_materializing_embeddings(self, spark):
        # Synthetic texts of random words, which share few n-grams.
        letters = np.random.default_rng(0).integers(
            ord("a"), ord("z"), (8, 12_000, 10), np.uint8
        )
        docs = texts(
            spark, [b" ".join(map(bytes, words)).decode() for words in letters]
        )
        tracemalloc.start()
        try:
            model = fit_toxicity_model(
                docs, self.labels(spark, [(i, i % 2) for i in range(8)])
            )
            non_toxic_ids = collect_rows(drop_toxic(docs, model).select("doc_id"))
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        embeddings = model.embeddings
        assert sorted(non_toxic_ids) == [(0,), (2,), (4,), (6,)]
        assert (
            embeddings.shape == (len(model.subwords), 16)
            and len(embeddings) > 2_000_000
        )
        assert peak_bytes < embeddings.nbytes * 0.6

    def test_model_is_unaffected_by_block_size_and_pickling(self, spark, monkeypatch):
        docs = texts(spark, [ENGLISH, GERMAN, RUSSIAN])
        label_rows = [(0, 0), (1, 0), (2, 1)]
        baseline = fit_toxicity_model(docs, self.labels(spark, label_rows))
        monkeypatch.setattr("skyledger.llm.toxicity._BLOCK_ROWS", 7)
        blockwise = fit_toxicity_model(docs, self.labels(spark, label_rows))
        for model in blockwise, pickle.loads(pickle.dumps(blockwise)):
            np.testing.assert_array_equal(model.embeddings, baseline.embeddings)
            np.testing.assert_allclose(
                model.log_odds()[0], baseline.log_odds()[0], atol=1e-5
            )

    def test_detects_unseen_misspellings(self, spark, model):
        endings = ("nincompooop nincompop", "DUNDERHEADS!", "grand")
        values = [f"the town was {ending}" for ending in endings]
        assert collect_rows(
            drop_toxic(texts(spark, values), model).select("doc_id")
        ) == [(2,)]

    def test_edge_case_rows(self, spark, model):
        values = [
            None,
            "",
            "!!!",
            ENGLISH,
            ENGLISH,
            f"{ENGLISH} " * 9000 + "dunderhead " * 9000,
        ]
        scored = score_toxicity(texts(spark, values), model).orderBy("doc_id")
        assert scored.columns == texts(spark, []).columns
        scores = [row.toxicity for row in scored.collect()]
        assert scores[0] == scores[1] == scores[2] < 0.5
        assert scores[3] == scores[4] < 0.5 < scores[5]
        assert drop_toxic(texts(spark, []), model).count() == 0

    @pytest.mark.parametrize(("marks", "kept"), [([], 2), ([(0, 0)], 2), ([(0, 1)], 0)])
    def test_fewer_than_two_classes(self, spark, marks, kept):
        docs = texts(spark, [ENGLISH, None])
        model = fit_toxicity_model(docs, self.labels(spark, marks))
        assert drop_toxic(docs, model).count() == kept

    def test_labelled_texts_without_words(self, spark):
        docs = texts(spark, ["", None])
        model = fit_toxicity_model(docs, self.labels(spark, [(0, 0), (1, 1)]))
        assert [row.toxicity for row in score_toxicity(docs, model).collect()] == [
            0.5,
            0.5,
        ]
