"""Token counts under a unigram model, computed once per shared prefix of words.

A word is scored by the best segmentation into vocabulary pieces: the forward
score of a prefix is the best score of a shorter prefix plus the piece between
them. Prefixes shared by several words have the same forward scores, so each
block of texts puts its distinct words into a trie, computes a node's score and
piece count when the node is made, and keeps the count at the word's last node.

The vocabulary is a SentencePiece model file. Unigram models bring scores. A
merge-based vocabulary lists pieces by how early they were merged, which follows
how often they occur; a piece at rank r then has the probability of Zipf's law,
1 / ((r + 1) ln n). The count is that of the unigram reading, not of the merge order.

A character in no piece costs as many tokens as it has bytes if the model falls
back to bytes, else one. Null and empty texts have no tokens. Words are cut at
spaces and keep the space in front of them.
"""

from __future__ import annotations

import math
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from feedlab.llm.pieces import MARK, MODEL_NAME, in_blocks, model_path, ship
from feedlab.sources.tables import load


class UnigramCounter:
    """Best segmentations of words, over a trie of their characters."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool = True):
        self.scores, self.byte_fallback = scores, byte_fallback
        # Every beginning of a piece, with the score where it is a whole piece.
        self.begun = {p[:i]: None for p in scores for i in range(1, len(p))} | scores
        self.floor = min(scores.values(), default=0.0) - 10.0

    @classmethod
    def from_file(cls, path: str) -> UnigramCounter:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        usable = [i for i in range(model.get_piece_size())
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = {model.id_to_piece(i): model.get_score(i) for i in usable}
        if all(s == int(s) for s in scores.values()):  # ranks of merges
            norm = math.log(math.log(max(len(scores), 3)))
            scores = {p: -math.log(1 - s) - norm for p, s in scores.items()}
        return cls(scores, any(model.is_byte(i) for i in range(model.get_piece_size())))

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each of several distinct words.

        Sorted words pass the trie's nodes depth first, so the nodes of the
        current path are all that is held.
        """
        order = sorted(range(len(words)), key=words.__getitem__)
        counts = np.zeros(len(words), np.int64)
        # For each node of the path: best score, its pieces, and where pieces that go on may have begun.
        best, tokens, starts, path = [0.0], [0], [[]], ""
        begun = self.begun
        for at in order:
            word = words[at]
            shared = len(os.path.commonprefix((path, word)))
            del best[shared + 1:], tokens[shared + 1:], starts[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                top = best[end - 1] + self.floor
                many = tokens[end - 1] + (len(word[end - 1].encode()) if self.byte_fallback else 1)
                live = []
                for start in (*starts[end - 1], end - 1):
                    part = word[start:end]
                    if part in begun:
                        live.append(start)
                        score = begun[part]
                        if score is not None and best[start] + score > top:
                            top, many = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(many)
                starts.append(live)
            path = word
            counts[at] = tokens[-1]
        return counts

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text of an array without nulls."""
        parts = pc.split_pattern(texts, " ")
        coded = parts.flatten().dictionary_encode()
        counts = self.count_words([MARK + w for w in coded.dictionary.to_pylist()])
        total = np.concatenate([[0], np.cumsum(counts[coded.indices.to_numpy(zero_copy_only=False)])])
        bounds = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        return np.where(pc.equal(texts, "").to_numpy(zero_copy_only=False), 0, total[bounds[1:]] - total[bounds[:-1]])


@lru_cache(maxsize=2)
def counter(path: str) -> UnigramCounter:
    return UnigramCounter.from_file(model_path(path))


def with_token_counts(docs: DataFrame, model: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text."""
    model = ship(docs.sparkSession, model)

    @F.arrow_udf(LongType())
    def run(texts: pa.Array) -> pa.Array:
        found = [counter(model).count(block) for block in in_blocks(texts)]
        return pa.array(np.concatenate(found) if found else np.zeros(0, np.int64), pa.int64())

    return docs.withColumn(out, run(F.col(text)))


def token_count_query(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Number of tokens of every document."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)
    return with_token_counts(load(spark, base, "documents").select("doc_id", "text"), model).select("doc_id", "n_tokens")
