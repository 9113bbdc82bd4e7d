"""The model equals a plain one counted in dictionaries, adds up to one and beats single words."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeshop.llm import katz_model

END, START = "</s>", "<s>"


class PlainKatz:
    """The same model over Python dictionaries."""

    def __init__(self, texts):
        pairs = [pair for text in texts for pair in self.pairs_of(text)]
        self.pairs, self.words = Counter(pairs), Counter(w for _, w in pairs)
        self.contexts, self.total = Counter(c for c, _ in pairs), len(pairs)
        self.word_loss, self.pair_loss = self.losses(self.words), self.losses(self.pairs)
        self.unknown = 1 - sum(self.single(w) for w in self.words)
        self.weights = {}
        for context, count in self.contexts.items():
            after = [w for c, w in self.pairs if c == context]
            left = sum(self.pair_loss[min(self.pairs[context, w], 5)] for w in after)
            self.weights[context] = left / count / (1 - sum(self.single(w) for w in after))

    @staticmethod
    def pairs_of(text):
        words = (text or "").lower().split() + [END]
        return list(zip([START, *words], words))

    @staticmethod
    def losses(counts):
        n = Counter(counts.values())
        plain = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
        turing = {r: r - (r + 1) * n[r + 1] / n[r] if n[r] else plain for r in range(1, 6)}
        return {r: loss if 0 < loss < r else plain for r, loss in turing.items()}

    def single(self, word):
        count = self.words[word]
        return (count - self.word_loss[min(count, 5)]) / self.total if count else self.unknown

    def p(self, context, word):
        count = self.pairs[context, word]
        if count:
            return (count - self.pair_loss[min(count, 5)]) / self.contexts[context]
        return self.weights.get(context, 1.0) * self.single(word)


def made_up_texts(number, seed):
    rng, order = random.Random(seed), random.Random(6)
    follow = {f"w{i}": [f"w{order.randrange(60)}" for _ in range(3)] for i in range(60)}
    for _ in range(number):
        words = [f"w{rng.randrange(60)}"]
        for _ in range(rng.randint(0, 60)):
            words.append(rng.choice(follow[words[-1]]) if rng.random() < 0.9 else f"rare{rng.randrange(3000)}")
            if words[-1] not in follow:
                words.append("w1")
        yield " ".join(words)


@pytest.mark.parametrize("bucket_tokens", [katz_model.BUCKET_TOKENS, 400])
def test_equals_a_plain_model(spark, bucket_tokens):
    # The small size spreads frequent contexts over many buckets.
    texts = [*made_up_texts(300, 1), None, " "]
    plain = PlainKatz(texts)
    for context in [START, "w1", "w2", "rare7"]:
        assert abs(sum(plain.p(context, w) for w in [*plain.words, "never seen"]) - 1) < 1e-9
    model = katz_model.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), bucket_tokens)
    assert (model.tokens, model.singles.vocabulary) == (plain.total, len(plain.words))
    # Shared and missing ids, repeated rows, unknown words and contexts, a text longer than a block.
    new = [*enumerate(made_up_texts(60, 2)), (None, "W1 never-seen w1"), (None, None), (3, "w1 w1"), (3, "w1 w1"),
           (-1, " ".join(made_up_texts(90, 3)))]
    rows = katz_model.score(spark.createDataFrame(new, "doc_id long, text string"), model).collect()
    wanted = []
    for doc_id, text in new:
        pairs = plain.pairs_of(text)
        base = sum(math.log10((plain.words[w] + 1) / (plain.total + len(plain.words) + 1)) for _, w in pairs)
        wanted.append((str(doc_id), len(pairs), sum(w in plain.words for _, w in pairs), base, sum(math.log10(plain.p(*p)) for p in pairs)))
    found = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.base_score, r.score) for r in rows)
    assert len(found) == len(wanted)
    for one, other in zip(found, sorted(wanted)):
        assert one[:3] == other[:3] and one[3:] == pytest.approx(other[3:], abs=1e-6)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_blocks_keep_every_document(spark, scratch_dir):
    docs = spark.createDataFrame([(i, "a b c") for i in range(50)] + [(50, "a " * 99)], "doc_id long, text string")
    blocks = katz_model.text_blocks(docs, f"{scratch_dir}/blocks", block_tokens=20)
    assert blocks.count() > 10 and sorted(i for r in blocks.collect() for i in r.doc_ids) == list(range(51))


def test_learning_and_scoring_together(spark):
    docs = spark.createDataFrame(list(enumerate(made_up_texts(80, 4))), "doc_id long, text string")
    learn = F.col("doc_id") % 4 != 0
    apart = katz_model.score(docs, katz_model.train(docs.filter(learn))).collect()
    model, together = katz_model.train_and_score(docs, learn)
    assert sorted(together.collect()) == sorted(apart)


def test_no_training_text(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = katz_model.train(none)
    one = katz_model.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (one.n_tokens, one.n_known, one.score) == (3, 0, 0.0) and katz_model.score(none, model).count() == 0
