"""Token counts of whole texts under a unigram vocabulary, without building the tokens.

A tokenizer of this kind splits each word into the pieces with the best total score.  The
pieces that occur in a word come from an Aho-Corasick automaton over the vocabulary, and one
pass over them carries the best score and its number of pieces along, nothing else.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.llm.text import Words, blocks

SPACE = "▁"  # stands for the blank before a word
KEPT_WORDS = 400_000  # counts remembered by each worker process


def read_vocabulary(path: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model file, without its control, unknown and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not special(i)}


class Counter:
    """Counts the pieces of single words.

    Ties go to the longer last piece, as in tokenizers that keep the first best way to each
    place.  A character outside the vocabulary scores 10 below the worst piece and becomes one
    token for each of its UTF-8 bytes.
    """

    def __init__(self, vocabulary: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {p for p in vocabulary if len(p) == 1}
        self.unknown = min(vocabulary.values()) - 10

    def count(self, word: str) -> int:
        word = SPACE + word
        score, pieces = [0.0] + [-np.inf] * len(word), [0] * (len(word) + 1)
        done = 0

        def unknown(upto: int) -> None:
            for k in range(done, upto):
                if word[k] not in self.single and score[k] + self.unknown > score[k + 1]:
                    score[k + 1] = score[k] + self.unknown
                    pieces[k + 1] = pieces[k] + len(word[k].encode())

        for last, (length, value) in self.automaton.iter(word):
            if last > done:  # all pieces that end earlier are known
                unknown(last)
                done = last
            here = score[last + 1 - length] + value
            if here > score[last + 1]:
                score[last + 1], pieces[last + 1] = here, pieces[last + 1 - length] + 1
        unknown(len(word))
        return pieces[-1]


def _count(vocabulary: dict[str, float]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, kept = Counter(vocabulary), {}
        for batch in blocks(batches):
            words = Words(batch.column("text"))
            held, at, back = np.unique(words.hashes, return_index=True, return_inverse=True)
            if len(kept) > KEPT_WORDS:
                kept = {}
            data, each = words.data.tobytes(), np.empty(len(held), dtype=np.int64)
            for k, (h, a, b) in enumerate(zip(held.tolist(), words.first[at].tolist(), words.last[at].tolist())):
                n = kept.get(h)
                if n is None:
                    n = kept[h] = counter.count(data[a:b].decode())
                each[k] = n
            total = np.append(0, np.cumsum(each[back]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.starts)), pa.array(np.diff(total[words.starts]))], names=["doc_id", "n_words", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """n_words and n_tokens of each text, beside its doc_id; null and empty texts have 0.

    ``model_file`` is a SentencePiece model, whose pieces and scores are read as a unigram
    vocabulary; by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    vocabulary = read_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(_count(vocabulary), "doc_id long, n_words long, n_tokens long")
