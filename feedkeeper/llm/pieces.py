"""Exact SentencePiece BPE encoding with a table of last tokens, and decoding.

Every prefix of a text has one last token, whatever follows. An automaton finds
the vocabulary entries that end at a place; the one that is compatible with the
last token of the prefix before it is that place's last token. Reading the table
backwards gives the ids, in time linear in the text and without merging it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from itertools import chain
from operator import itemgetter

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from feedkeeper.llm.texts import map_texts

MODEL_FILE = "piece_bpe_32k.model"
_SPACE = "▁"
#: Stretches of text and pairs of tokens remembered in a task.
REMEMBERED = 300_000


class PieceEncoder:
    """Encodes like the library's ``encode`` for BPE models without user-defined symbols."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.vocab_size()
        special = (self.model.is_control, self.model.is_unknown, self.model.is_byte, self.model.is_unused)
        self.scores = {self.model.id_to_piece(i): self.model.get_score(i) for i in range(size) if not any(f(i) for f in special)}
        self.size = size
        self.ids = {piece: self.model.piece_to_id(piece) for piece in self.scores}
        self.pieces = {i: piece for piece, i in self.ids.items()}
        self.letters = set("".join(self.scores))
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if len(piece) == 1 or self._merged(piece) == [piece]:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.stretches = self._cutter()
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, tuple[list[int], str]] = {}

    def _cutter(self) -> Callable[[str], list[str]]:
        """Cuts a text where no vocabulary entry reaches over, so that each distinct stretch is encoded once."""
        letters = re.escape("".join(sorted(c for c in self.letters if c.isalpha())))
        words = rf"{_SPACE}*[{letters}]+|{_SPACE}*[^{_SPACE}\n{letters}]+|{_SPACE}+|\n"
        for pattern in (words, rf"{_SPACE}*[^{_SPACE}]+|{_SPACE}+"):
            cut = re.compile(pattern).findall
            if all(cut(piece) == [piece] for piece in self.scores):
                return cut
        return lambda text: [text] if text else []

    def _merged(self, text: str) -> list[str]:
        """Plain merging of a short text: always the best-scored neighbours, the leftmost of equals."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _fit(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when they stand side by side."""
        if len(self.pairs) > REMEMBERED:
            self.pairs.clear()
        a, b = self.pieces[left], self.pieces[right]
        fit = self.pairs[left * self.size + right] = self._merged(a + b) == [a, b]
        return fit

    def _tokens(self, text: str) -> list[int]:
        """Ids of a text whose characters are all in the vocabulary."""
        known, size = self.pairs.get, self.size
        last = [-1] * len(text)
        for end, (token, length) in self.automaton.iter(text):
            if last[end] < 0:
                start = end - length
                if start >= 0:
                    fit = known(last[start] * size + token)
                    if fit is None:
                        fit = self._fit(last[start], token)
                    if not fit:
                        continue
                last[end] = token
        ids, end, pieces = [], len(text) - 1, self.pieces
        while end >= 0:
            ids.append(last[end])
            end -= len(pieces[last[end]])
        ids.reverse()
        return ids

    def _stretch(self, text: str) -> list[int]:
        """Ids of a stretch; characters outside the vocabulary become their bytes."""
        if self.letters.issuperset(text):
            return self._tokens(text)
        ids, start = [], 0
        for i, c in enumerate(text):
            if c not in self.letters:
                ids += self._tokens(text[start:i])
                ids += self._outside(c)
                start = i + 1
        return ids + self._tokens(text[start:])

    def _outside(self, letter: str) -> list[int]:
        ids = [self.model.piece_to_id(f"<0x{b:02X}>") for b in letter.encode()]
        return [self.model.unk_id()] if self.model.unk_id() in ids else ids

    def encode(self, text: str) -> tuple[list[int], str]:
        """The ids, and the same as decimal numbers joined by commas."""
        stretches = self.stretches(self.model.normalize(text))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found = list(map(self.known.get, stretches))
        if None in found:
            for i, stretch in enumerate(stretches):
                if found[i] is None:
                    found[i] = self.known.get(stretch)
                    if found[i] is None:
                        ids = self._stretch(stretch)
                        found[i] = tuple(ids), ",".join(map(str, ids))
                        if len(stretch) <= 64:
                            self.known[stretch] = found[i]
        return list(chain.from_iterable(map(itemgetter(0), found))), ",".join(map(itemgetter(1), found))


def model_bytes(path: str | None) -> bytes:
    """The tokenizer file's content; by default the 32k BPE model in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, keep: list, model: str | None = None, text: str = "text", with_ids: bool = True) -> DataFrame:
    """``keep`` with each text's ids, their number, and digests of the ids and of the decoded text.

    A null text counts as empty and has no ids. ``ids_sha256`` is taken of the
    decimal ids joined by commas. ``with_ids=False`` leaves the ids themselves out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model_bytes(model))

    def make():
        encoder = PieceEncoder(shared.value)
        sha256, decode = hashlib.sha256, encoder.model.decode

        def run(texts):
            columns = [[], [], [], []]
            for text in texts:
                ids, written = encoder.encode(text.decode() if text else "")
                row = ids, len(ids), sha256(written.encode()).hexdigest(), sha256(decode(ids).encode()).hexdigest() if ids else sha256().hexdigest()
                for column, value in zip(columns, row):
                    column.append(value)
                if not with_ids:
                    columns[0].clear()
            return columns if with_ids else columns[1:]

        return run

    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, make, f"ids array<int>, {fields}" if with_ids else fields, keep, text)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    return encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"], with_ids=False)
