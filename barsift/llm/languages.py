"""Language of documents from a linear-chain conditional random field over their words.

Every word gets a language. Its features are the three-byte pieces of its spelling, among them its
first and last letters, and whether it is in the lexicon of one of the languages. Learned transitions
between neighbours let a text change its language, but seldom. The forward-backward algorithm gives
each word's probabilities; a document has the language that most of its words are expected to have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsift.llm.storage import table
from barsift.llm.words import LETTERS, span_hashes, word_spans

UNKNOWN = "und"


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


class Tagger:
    """Word features, and the weights that the random field gives them.

    Texts are tagged in chains of ``chain`` words, so that chains of many texts run side by side.
    """

    def __init__(self, languages: list[str], chain: int = 64, pieces: int = 1 << 18):
        n = len(languages)
        self.languages, self.chain, self.pieces = languages, chain, pieces
        self.spelling = np.zeros((pieces, n), np.float32)
        self.met = np.zeros(pieces, bool)
        self.lexicon = np.zeros(0, np.uint64)
        self.listed = np.zeros(0, np.int64)
        self.membership = np.zeros((n + 1, n), np.float32)
        self.transitions = np.zeros((n, n), np.float32)

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of all words one after the other, the pieces' number by word, and each word's lexicon
        (the number of languages: none)."""
        data = b" " + text.lower().encode("utf-8", "surrogatepass") + b"  "
        starts, ends = word_spans(data)
        raw = np.frombuffer(data, np.uint8)
        letters = np.where(LETTERS[raw], raw, 0).astype(np.int64)
        pieces = (letters[:-2] * 66_037 + letters[1:-1] * 257 + letters[2:] * 7_919_993) % self.pieces
        inside = np.zeros(len(pieces) + 1, np.int8)
        np.add.at(inside, starts - 1, 1)
        np.add.at(inside, ends - 1, -1)
        inside = np.cumsum(inside[:-1]) > 0
        return pieces[inside], ends - starts, self.look_up(span_hashes(data, starts, ends))

    def look_up(self, words: np.ndarray) -> np.ndarray:
        if not len(self.lexicon):
            return np.full(len(words), len(self.languages))
        at = np.minimum(np.searchsorted(self.lexicon, words), len(self.lexicon) - 1)
        return np.where(self.lexicon[at] == words, self.listed[at], len(self.languages))

    def scores(self, pieces: np.ndarray, sizes: np.ndarray, listed: np.ndarray) -> np.ndarray:
        """Each word's score for each language: the mean of its pieces' weights and its lexicon's."""
        at = np.cumsum(sizes) - sizes
        return np.add.reduceat(self.spelling[pieces], at) / sizes[:, None] + self.membership[listed]

    def marginals(self, scores: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over chains (chains, words, languages), whose first ``valid`` words count: each
        word's probabilities, and the expected number of each transition."""
        emit = np.exp(scores - scores.max(2, keepdims=True))
        move = np.exp(self.transitions - self.transitions.max())
        n, length, _ = emit.shape
        forward, backward = np.empty_like(emit), np.ones_like(emit)
        for t in range(length):
            forward[:, t] = emit[:, t] * (forward[:, t - 1] @ move if t else 1)
            forward[:, t] /= forward[:, t].sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            step = (emit[:, t + 1] * backward[:, t + 1]) @ move.T
            backward[:, t] = np.where(valid[:, t + 1, None], step / step.sum(1, keepdims=True), 1)
        both = forward * backward
        both /= both.sum(2, keepdims=True)
        ahead = emit[:, 1:] * backward[:, 1:]
        joint = np.einsum("nti,ntj->ntij", forward[:, :-1], ahead, optimize=True) * move
        joint /= joint.sum((2, 3), keepdims=True)
        return both * valid[:, :, None], (joint * valid[:, 1:, None, None]).sum((0, 1))

    def tag(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of words of each text, every word's probability for each language, and the share of each
        text's pieces that the learned texts have; every text has a word."""
        found = [self.features(t) for t in texts]
        words = np.array([len(f[1]) for f in found])
        scores = self.scores(*(np.concatenate(x) for x in zip(*found)))
        chains = -(-words // self.chain)
        within = np.arange(len(scores)) - np.repeat(np.cumsum(words) - words, words)
        row = np.repeat(np.cumsum(chains) - chains, words) + within // self.chain
        padded = np.zeros((chains.sum(), self.chain, len(self.languages)), np.float32)
        valid = np.zeros(padded.shape[:2], bool)
        padded[row, within % self.chain], valid[row, within % self.chain] = scores, True
        for start in range(0, len(padded), 4096):
            part = slice(start, start + 4096)
            padded[part] = self.marginals(padded[part], valid[part])[0]
        return words, padded[row, within % self.chain], np.array([self.met[f[0]].mean() for f in found])

    def shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Expected share of each language in the words of each text, and how familiar the text is (see ``tag``)."""
        words, by_word, familiar = self.tag(texts)
        return np.add.reduceat(by_word.astype(float), np.cumsum(words) - words) / words[:, None], familiar

    def stretches(self, texts: list[str]) -> list[list[tuple[int, int, str]]]:
        """Runs of successive words of one language in each text: first character, that after the last, language."""
        words, by_word, _ = self.tag(texts)
        out = []
        for text, best in zip(texts, np.split(by_word.argmax(1), np.cumsum(words)[:-1])):
            data = text.encode("utf-8", "surrogatepass")
            starts, ends = word_spans(data)
            characters = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
            first = np.flatnonzero(np.diff(best, prepend=-1))
            last = np.append(first[1:], len(best)) - 1
            found = zip(characters[starts[first]].tolist(), characters[ends[last]].tolist(), best[first].tolist())
            out.append([(a, b, self.languages[k]) for a, b, k in found])
        return out


def train_tagger(texts: list[str], labels: list[str], words_by_language: int = 200_000, epochs: int = 4,
                 seed: int = 5) -> Tagger:
    """Fit a tagger to whole texts of one language each.

    Chains are put together from stretches of one or two texts, so that the transitions learn how a text
    changes its language. ``words_by_language`` bounds the words used, drawn from all parts of the texts.
    """
    random = np.random.default_rng(seed)
    tagger = Tagger(sorted(set(labels)))
    n, half = len(tagger.languages), tagger.chain // 2
    code = {language: k for k, language in enumerate(tagger.languages)}
    words, owners = [], []
    for text, label in zip(texts, labels):
        data = text.lower().encode("utf-8", "surrogatepass")
        words.append(span_hashes(data, *word_spans(data)))
        owners.append(np.full(len(words[-1]), code[label]))
    seen, which = np.unique(np.concatenate(words), return_inverse=True)
    counts = np.stack([np.bincount(which[np.concatenate(owners) == k], minlength=len(seen)) for k in range(n)], 1)
    own = (counts.sum(1) >= 5) & (counts.max(1) >= 0.9 * counts.sum(1))
    tagger.lexicon, tagger.listed = seen[own], counts[own].argmax(1)

    stretches: list[list[tuple]] = [[] for _ in range(n)]
    for text, label in zip(texts, labels):
        pieces, sizes, listed = tagger.features(text)
        tagger.met[pieces] = True
        ends = np.cumsum(sizes)
        for a in range(0, len(sizes) - half + 1, half):
            first = ends[a] - sizes[a]
            stretches[code[label]].append((pieces[first : ends[a + half - 1]], sizes[a : a + half], listed[a : a + half], code[label]))
    pool = []
    for own_stretches in stretches:
        chosen = random.permutation(len(own_stretches))[: words_by_language // half]
        pool += [own_stretches[k] for k in chosen]
    if not pool:
        return tagger
    learned = {name: np.full_like(getattr(tagger, name), 1e-3) for name in ("spelling", "membership", "transitions")}
    for _ in range(epochs):
        order = random.permutation(len(pool))
        order = np.concatenate([order, order[: len(order) % 2]])
        # half of the chains go on in their own language, as nearly all texts do
        pairs = [(pool[a], pool[b] if random.random() < 0.1 or pool[a][3] == pool[b][3] else pool[a])
                 for a, b in zip(order[::2], order[1::2])]
        pairs += [(pool[b], pool[b]) for b in order[1::2]]
        for start in range(0, len(pairs), 256):
            some = [s for pair in pairs[start : start + 256] for s in pair]
            pieces, sizes, listed = (np.concatenate([s[k] for s in some]) for k in range(3))
            truth = np.repeat([s[3] for s in some], half)
            scores = tagger.scores(pieces, sizes, listed).reshape(-1, 2 * half, n)
            expected, moves = tagger.marginals(scores, np.ones(scores.shape[:2], bool))
            error = np.eye(n, dtype=np.float32)[truth] - expected.reshape(-1, n)
            before, after = truth.reshape(-1, 2 * half)[:, :-1].ravel(), truth.reshape(-1, 2 * half)[:, 1:].ravel()
            actual = np.bincount(before * n + after, minlength=n * n).reshape(n, n)
            spread = np.repeat(error / sizes[:, None], sizes, 0)
            steps = {
                "spelling": np.stack([np.bincount(pieces, spread[:, k], tagger.pieces) for k in range(n)], 1),
                "membership": np.stack([np.bincount(listed, error[:, k], n + 1) for k in range(n)], 1),
                "transitions": actual - moves,
            }
            for name, step in steps.items():
                learned[name] += step**2
                getattr(tagger, name)[...] += 0.3 * step / np.sqrt(learned[name])
    return tagger


def learn_languages(labelled: DataFrame, sample: int = 300) -> Tagger | None:
    """A tagger for the languages of ``labelled`` (doc_id, text, lang); None if no label is known.

    About ``sample`` documents of each language, chosen by a hash of doc_id, are used for learning; they are the only
    texts that reach the driver, and the numbers of documents by language every task.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = labelled.groupBy("lang").count().withColumnRenamed("count", "n")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30)) / (1 << 30)
    chosen = labelled.join(F.broadcast(counts), "lang").where(draw < sample / F.col("n")).select("doc_id", "text", "lang").collect()
    chosen = sorted((r for r in chosen if has_letter(r.text)), key=lambda r: (r.doc_id is None, r.doc_id, r.text))
    return train_tagger([r.text for r in chosen], [r.lang for r in chosen]) if chosen else None


def identify_languages(docs: DataFrame, labelled: DataFrame, sample: int = 300) -> DataFrame:
    """Language of every document (doc_id, text), learned from ``labelled`` as ``learn_languages`` does.

    Returns doc_id, lang_pred, score (the expected share of the text's words in that language) and familiar
    (the share of its spelling that occurs in any of the languages). A text that is null or has no letter
    gets "und", 0 and 0. If no label is known, every text gets "und", 0 and null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_languages(labelled, sample))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = part.column("text").to_pylist()
                known = [k for k, t in enumerate(texts) if tagger and has_letter(t)]
                names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                familiar = [0.0 if tagger else None] * len(texts)
                if known:
                    shares, met = tagger.shares([texts[k] for k in known])
                    for k, best, score, share in zip(known, shares.argmax(1).tolist(), shares.max(1).tolist(), met.tolist()):
                        names[k], scores[k], familiar[k] = tagger.languages[best], min(1.0, score), share
                yield pa.record_batch({"doc_id": part.column("doc_id"), "lang_pred": pa.array(names, pa.string()),
                                       "score": pa.array(scores, pa.float64()), "familiar": pa.array(familiar, pa.float64())})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(predict, "doc_id long, lang_pred string, score double, familiar double")


def language_stretches(docs: DataFrame, labelled: DataFrame, sample: int = 300) -> DataFrame:
    """The stretches of one language in every document, for texts that change between languages.

    Returns doc_id and stretches, an array of (start, end, lang) in order; positions count characters, the end is
    exclusive. Texts without letters have none, and so have all texts if ``labelled`` has no label.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_languages(labelled, sample))
    kind = "array<struct<start: long, end: long, lang: string>>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = part.column("text").to_pylist()
                known = [k for k, t in enumerate(texts) if shared.value and has_letter(t)]
                rows: list[list[dict]] = [[] for _ in texts]
                for k, found in zip(known, shared.value.stretches([texts[k] for k in known]) if known else ()):
                    rows[k] = [dict(zip(("start", "end", "lang"), s)) for s in found]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "stretches": pa.array(rows, pa.list_(entry))})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(cut, f"doc_id long, stretches {kind}")


def held_out() -> Column:
    """Whether a document is kept from learning: a third of all, by doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents of a data folder, learned from two thirds of those with a label."""
    docs = table(spark, folder, "documents")
    found = identify_languages(docs, docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
