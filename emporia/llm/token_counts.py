"""Numbers of tokens, without encoding most words.

A vocabulary entry need not be what its own text encodes to: other merge rules may come
first.  :func:`whole_tokens` proves once, before the job starts, which entries do encode
alone as one token.  Words of a text that are among them count one each; only the other
words are merged, rule by rule.

Null texts give null, the empty text gives 0.  Texts may have any length and any characters.
Counts are remembered for at most ``REMEMBERED`` strings per task, which changes no result.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from emporia.llm.subwords import BytePairVocabulary

REMEMBERED = 200_000


def whole_tokens(vocabulary: BytePairVocabulary) -> frozenset[str]:
    """Entries that are one word of a text and that the merge rules build from it alone."""
    whole = set()
    for data in vocabulary.id_of:
        try:
            word = data.decode()
        except UnicodeDecodeError:  # part of a character is never a word
            continue
        if vocabulary.words.findall(word) == [word] and len(vocabulary.merge(data)) == 1:
            whole.add(word)
    return frozenset(whole)


class TokenCounter:
    """Counts tokens with a vocabulary and its proven whole tokens."""

    def __init__(self, vocabulary: BytePairVocabulary, whole: frozenset[str]):
        self.vocabulary, self.whole = vocabulary, whole
        self.merged: dict[str, int] = {}
        self.after_space: dict[str, int] = {}

    def of_words(self, words: list[str]) -> int:
        rest = [w for w in words if w not in self.whole]
        for word in rest:
            if word not in self.merged:
                self.merged[word] = len(self.vocabulary.merge(word.encode()))
        return len(words) - len(rest) + sum(map(self.merged.__getitem__, rest))

    def of_text(self, text: str) -> int:
        """Special tokens of the vocabulary count one each where their strings occur."""
        if marks := self.vocabulary.added_pattern and self.vocabulary.added_pattern.findall(text):
            return len(marks) + sum(map(self.of_plain, self.vocabulary.added_pattern.split(text)))
        return self.of_plain(text)

    def of_plain(self, text: str) -> int:
        """A word never reaches across a single space between other characters, so the parts
        between such spaces are counted on their own, and each different part once."""
        first, *parts = text.split(" ")
        new = [p for p in parts if p not in self.after_space]
        if first[-1:].isspace() or any(not p or p[0].isspace() or p[-1].isspace() for p in new):
            return self.of_words(self.vocabulary.words.findall(text))
        for part in set(new):
            self.after_space[part] = self.of_words(self.vocabulary.words.findall(" " + part))
        return self.of_words(self.vocabulary.words.findall(first)) + sum(map(self.after_space.__getitem__, parts))

    def forget(self, bound: int = 0) -> None:
        if len(self.merged) > bound:
            self.merged.clear()
        if len(self.after_space) > bound:
            self.after_space.clear()


def count_column(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text column; ``tokenizer`` is what ``load_vocabulary`` returned."""
    proven = spark.sparkContext.broadcast((tokenizer, whole_tokens(BytePairVocabulary(json.loads(tokenizer)))))

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        specification, whole = proven.value
        counter = TokenCounter(BytePairVocabulary(json.loads(specification)), whole)
        for batch in batches:
            counts = []
            for value in batch:
                counts.append(counter.of_text(value.as_py()) if value.is_valid else None)
                counter.forget(REMEMBERED)
            yield pa.array(counts, pa.int64())

    return count(text)
