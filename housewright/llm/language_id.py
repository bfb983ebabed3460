"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each word's bytes forwards and backwards and labels every
byte with log probabilities of the languages; a document's language has the
largest sum over all of its bytes.  Its state starts anew at every word, so a
word's labels don't depend on where it stands and repeated words are read once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housewright.llm.words import Words, find_words

UNKNOWN = "und"
PIECE_BYTES = 24  # longer words are read in pieces
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Reader:
    """One direction: a gate decides how much of the state a candidate replaces.

    ``bytes`` (256 x 2H) feeds gate and candidate, ``gate`` and ``candidate``
    (H x H) their states, ``labels`` (H x languages) the output.
    """

    bytes: np.ndarray
    gate: np.ndarray
    candidate: np.ndarray
    labels: np.ndarray

    @classmethod
    def draw(cls, rng: np.random.Generator, size: int, languages: int) -> Reader:
        normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        return cls(normal(256, 2 * size), normal(size, size), normal(size, size), normal(size, languages))

    def parts(self) -> list[np.ndarray]:
        return [self.bytes, self.gate, self.candidate, self.labels]

    def step(self, codes: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Next state, gate and candidate."""
        size, fed = state.shape[1], self.bytes[codes]
        gate = _sigmoid(fed[:, :size] + state @ self.gate)
        candidate = np.tanh(fed[:, size:] + (gate * state) @ self.candidate)
        return state + gate * (candidate - state), gate, candidate

    def gradients(self, codes: np.ndarray, steps: list[tuple], d_labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time; ``d_labels`` is the loss by each position's output."""
        size, grads = len(self.gate), [np.zeros_like(p) for p in self.parts()]
        later = np.zeros((len(codes), size), np.float32)
        for t in range(len(steps) - 1, -1, -1):
            before, gate, candidate, state = steps[t]
            grads[3] += state.T @ d_labels[:, t]
            d_state = later + d_labels[:, t] @ self.labels.T
            d_candidate = d_state * gate * (1 - candidate**2)
            d_gated = d_candidate @ self.candidate.T
            d_gate = (d_state * (candidate - before) + d_gated * before) * gate * (1 - gate)
            later = d_state * (1 - gate) + d_gated * gate + d_gate @ self.gate.T
            np.add.at(grads[0], codes[:, t], np.concatenate([d_gate, d_candidate], 1))
            grads[1] += before.T @ d_gate
            grads[2] += (gate * before).T @ d_candidate
        return grads


@dataclass
class LanguageModel:
    languages: list[str]
    forwards: Reader | None = None
    backwards: Reader | None = None

    def word_scores(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log probabilities of the languages, summed over the bytes of each word (zero-padded rows)."""
        order = np.argsort(-lengths, kind="stable")
        out = np.empty((len(codes), len(self.languages)), np.float32)
        for part in np.array_split(order, len(order) // 4096 + 1):
            if len(part):
                out[part] = self._labels(codes[part], lengths[part]).sum(1)
        return out

    def _labels(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log probabilities at every byte; zero past a word's end.  Longest words come first."""
        longest, rows = lengths[0], np.arange(len(codes))
        logits = np.zeros((len(codes), longest, len(self.languages)), np.float32)
        for reader, back in ((self.forwards, False), (self.backwards, True)):
            state = np.zeros((len(codes), len(reader.gate)), np.float32)
            for t in range(longest):
                n = np.searchsorted(-lengths, -t)
                at = lengths[:n] - 1 - t if back else np.full(n, t)
                state = reader.step(codes[rows[:n], at], state[:n])[0]
                logits[rows[:n], at] += state @ reader.labels
        logits = _log_softmax(logits)
        return np.where(np.arange(longest)[:, None] < lengths[:, None, None], logits, 0)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Each whole text's language, and its mean probability over the text's bytes."""
        found, scores = [], np.zeros(len(texts))
        for words in find_words(texts):
            sums, sizes = self._documents(words.pieces(PIECE_BYTES))
            best = sums.argmax(1)
            found += [self.languages[i] for i in best]
            scores[words.rows] = np.exp(sums[np.arange(len(best)), best] / np.maximum(sizes, 1))
        for i, text in enumerate(texts):
            if not any(map(str.isalpha, text.as_py() or "")):
                found[i], scores[i] = UNKNOWN, 0.0
        return found, scores

    def _documents(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        words.data = _LOWER[words.data]
        _, first, word = np.unique(words.hashes(), return_index=True, return_inverse=True)
        lengths = words.ends - words.starts
        at = words.starts[first, None] + np.arange(PIECE_BYTES)
        codes = np.where(np.arange(PIECE_BYTES) < lengths[first, None], words.data[np.minimum(at, len(words.data) - 1)], 0) if len(first) else np.zeros((0, 1), int)
        scores = self.word_scores(codes, lengths[first])
        n, sums = len(words.first), np.zeros((len(words.first), len(self.languages)))
        for i, column in enumerate(scores.T):
            sums[:, i] = np.bincount(words.doc, column[word], n)
        return sums, np.bincount(words.doc, lengths, n)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(-1, keepdims=True)
    return x - np.log(np.exp(x).sum(-1, keepdims=True))


def _train(codes: np.ndarray, lengths: np.ndarray, target: np.ndarray, weight: np.ndarray, languages: list[str], size: int, epochs: int, seed: int) -> LanguageModel:
    """Adam on the weighted cross-entropy of every byte's label."""
    rng = np.random.default_rng(seed)
    model = LanguageModel(languages, Reader.draw(rng, size, len(languages)), Reader.draw(rng, size, len(languages)))
    parts = model.forwards.parts() + model.backwards.parts()
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    updates, batch = 0, 256
    total = epochs * -(-len(codes) // batch)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(codes)), -(-len(codes) // batch)):
            rows = rows[np.argsort(lengths[rows])]
            own, longest = lengths[rows], lengths[rows].max()
            inside = np.arange(longest) < own[:, None]
            # The backward reader gets each word reversed, still at the row's start.
            mirror = np.where(inside, own[:, None] - 1 - np.arange(longest), np.arange(longest))
            ahead = codes[rows][:, :longest]
            both = [ahead, np.take_along_axis(ahead, mirror, 1)]
            steps, outs = [], []
            for reader, read in zip((model.forwards, model.backwards), both, strict=True):
                state, passed = np.zeros((len(rows), size), np.float32), []
                for t in range(longest):
                    before = state
                    state, gate, candidate = reader.step(read[:, t], before)
                    passed.append((before, gate, candidate, state))
                steps.append(passed)
                outs.append(np.stack([p[3] for p in passed], 1) @ reader.labels)
            d = np.exp(_log_softmax(outs[0] + np.take_along_axis(outs[1], mirror[..., None], 1)))
            d[np.arange(len(rows)), :, target[rows]] -= 1
            d *= (inside * (weight[rows] / (weight[rows] @ own))[:, None])[..., None].astype(np.float32)
            grads = model.forwards.gradients(both[0], steps[0], d)
            grads += model.backwards.gradients(both[1], steps[1], np.take_along_axis(d, mirror[..., None], 1))
            updates += 1
            rate = 0.02 * (1 - updates / (total + 1))
            for part, grad, (mean, square) in zip(parts, grads, moments, strict=True):
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad**2 - square)
                part -= rate * (mean / (1 - 0.9**updates)) / (np.sqrt(square / (1 - 0.99**updates)) + 1e-8)
    return model


def fit_language_model(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    max_docs: int = 3_000, max_words: int = 24_000, size: int = 16, epochs: int = 6, seed: int = 5,
) -> LanguageModel:
    """Learn the languages of labelled texts from at most ``max_words`` words of ``max_docs`` documents.

    Documents are drawn by a hash of their id, then different (language, word)
    pairs of their whole texts by a hash, with long words in pieces as they are
    read later.  Languages weigh the same however
    common they are.  Rows with a null id, text or language are left out; without
    any, the model answers ``und`` to everything.
    """
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    rows = rows.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    drawn = rows.select("id").orderBy(F.xxhash64("id"), "id").limit(max_docs).distinct()
    drawn = rows.join(F.broadcast(drawn), "id")  # at most ``max_docs`` ids
    word = F.explode(F.split("text", "[\\x20\\x09-\\x0D]+").cast("array<binary>")).alias("word")
    starts = F.sequence(F.lit(1), F.octet_length("word"), F.lit(PIECE_BYTES))
    pieces = F.transform(starts, lambda start: F.substring("word", start, F.lit(PIECE_BYTES)))
    words = drawn.select("lang", word).where("octet_length(word) > 0").select("lang", F.explode(pieces).alias("word"))
    words = words.groupBy("lang", "word").count()
    rows = words.orderBy(F.xxhash64("lang", "word"), "lang", "word").limit(max_words).collect()
    languages = sorted({row["lang"] for row in rows})
    if not rows:
        return LanguageModel([UNKNOWN])
    data = [bytes(row["word"]).ljust(PIECE_BYTES, b"\0") for row in rows]
    codes = _LOWER[np.frombuffer(b"".join(data), np.uint8).reshape(-1, PIECE_BYTES)]
    lengths = np.array([len(row["word"]) for row in rows])
    target = np.array([languages.index(row["lang"]) for row in rows])
    weight = np.sqrt([row["count"] for row in rows])
    weight /= np.bincount(target, weight)[target]
    return _train(codes, lengths, target, weight, languages, size, epochs, seed)


def language_of(text: str | Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, one of the model's languages, and ``score`` from 0 to 1 for each whole text.

    ``und`` with score 0 where a text is null or has no letter.
    """

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        if model.forwards is None:
            langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        else:
            langs, scores = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    return predict(text)
