"""Language identification in two steps: language family, then language.

A text is the square root of its hashed letter-trigram shares. One linear
classifier per family pair picks the family; within it, one linear support
vector machine per pair of languages votes. The model is fitted on a bounded
sample of labelled rows and is a few small arrays, sent with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.llm.textarrays import slices

FEATURES = 2048
UNDETERMINED = "und"

# Languages that are easily confused, by family; others form families of their own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
_FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs}

# Bytes as classes: letters keep their (lower-case) value, everything else is blank.
_CLASS = np.zeros(256, dtype=np.uint32)
_CLASS[97:123] = np.arange(97, 123)
_CLASS[65:91] = np.arange(97, 123)
_CLASS[128:] = np.arange(128, 256)


def features(column: pa.Array) -> Iterator[np.ndarray]:
    """Rows of trigram features for runs of texts, in order."""
    for first, end, raw, offsets in slices(column):
        codes = _CLASS[raw]
        grams = np.zeros(len(codes), dtype=np.uint32)
        if len(codes) > 2:
            a, b, c = codes[:-2], codes[1:-1], codes[2:]
            mixed = a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA77) + c * np.uint32(0xC2B2AE3D)
            grams[:-2] = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(21)
            grams[:-2][(b == 0)] = 0
        out = np.zeros((end - first, FEATURES), dtype=np.float32)
        for k, (x, y) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            if y - x > 2:
                row = np.bincount(grams[x:y - 2], minlength=FEATURES).astype(np.float32)
                row[0] = 0
                out[k] = np.sqrt(row / max(1.0, row.sum()))
        yield out


@dataclass
class LanguageModel:
    """``families``: family -> its languages; ``pairs``: (a, b) -> weights, positive for a."""

    families: dict[str, list[str]]
    family_pairs: dict[tuple[str, str], np.ndarray]
    language_pairs: dict[tuple[str, str], np.ndarray]

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names = sorted(self.families)
        family, sure = _vote(rows, names, self.family_pairs)
        langs = np.empty(len(rows), dtype=object)
        for k, name in enumerate(names):
            mine = np.flatnonzero(family == k)
            if len(mine):
                choice, own = _vote(rows[mine], self.families[name], self.language_pairs)
                langs[mine] = np.array(self.families[name], dtype=object)[choice]
                sure[mine] *= own
        return langs, sure


def _vote(rows: np.ndarray, names: list[str], pairs: dict) -> tuple[np.ndarray, np.ndarray]:
    """The name that wins most pairwise decisions (ties by margin), and how surely."""
    votes = np.zeros((len(rows), len(names)))
    least = np.full((len(rows), len(names)), 50.0)
    for (i, a), (j, b) in combinations(enumerate(names), 2):
        margin = rows @ pairs[a, b][:-1] + pairs[a, b][-1]
        votes[:, i] += (margin >= 0) + 1e-3 * np.tanh(margin)
        votes[:, j] += (margin < 0) - 1e-3 * np.tanh(margin)
        least[:, i] = np.minimum(least[:, i], margin)
        least[:, j] = np.minimum(least[:, j], -margin)
    choice = votes.argmax(axis=1)
    return choice, 1 / (1 + np.exp(-3 * least[np.arange(len(rows)), choice]))


def _support_vector_machine(rows: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Linear SVM with squared hinge loss and balanced classes, by accelerated gradient steps."""
    x = np.hstack([rows, np.ones((len(rows), 1), dtype=rows.dtype)])
    y = np.where(positive, 1.0, -1.0).astype(rows.dtype)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(rows.dtype)
    w = ahead = np.zeros(x.shape[1], dtype=rows.dtype)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.25 * (penalty * ahead - 2 * x.T @ (weight * slack * y))
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w


def fit(rows: np.ndarray, langs: np.ndarray) -> LanguageModel:
    """Fit all pairwise classifiers on feature rows and their languages."""
    families: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        families.setdefault(_FAMILY_OF.get(lang, f"{lang} alone"), []).append(lang)
    family = np.array([_FAMILY_OF.get(x, f"{x} alone") for x in langs], dtype=object)

    def machines(names: list[str], labels: np.ndarray) -> dict:
        out = {}
        for a, b in combinations(names, 2):
            own = (labels == a) | (labels == b)
            out[a, b] = _support_vector_machine(rows[own], labels[own] == a)
        return out

    inner = [machines(own, langs) for own in families.values()]
    return LanguageModel(families, machines(sorted(families), family), {k: v for m in inner for k, v in m.items()})


def train_language_model(labelled: DataFrame, per_language: int = 400, text: str = "text", lang: str = "lang",
                         key: str = "doc_id") -> LanguageModel:
    """Fit the model on about ``per_language`` rows of each language, chosen by a
    hash of the key so that reruns agree. Rows without language or letters are
    ignored; without labelled rows the model knows no language."""
    usable = labelled.where(F.col(lang).isNotNull() & has_letter(F.col(text)))
    # One row per language code, so this side of the join below stays tiny.
    share = usable.groupBy(lang).agg((F.lit(per_language) / F.count("*")).alias("__share"))
    draw = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.tobytes() for part in features(batch.column(1)) for r in part]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["lang", "row"])

    chosen = (usable.select(F.col(lang).alias("lang"), F.col(text).alias("text"), draw.alias("__draw"))
              .join(F.broadcast(share.withColumnRenamed(lang, "lang")), "lang").where("__draw < __share"))
    found = chosen.select("lang", "text").mapInArrow(task, "lang string, row binary").collect()
    if not found:
        return LanguageModel({}, {}, {})
    found.sort(key=lambda r: (r[0], bytes(r[1])))
    return fit(np.stack([np.frombuffer(r[1], dtype=np.float32) for r in found]), np.array([r[0] for r in found], dtype=object))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None,
                     language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add columns lang_pred and score (0 to 1), or as named, from each whole text alone.

    A null text or one without a letter gets ``und`` with score 0; so does every
    text when the model knows no language. All columns of ``docs`` stay, or
    those in ``keep``; earlier columns of the new names are replaced.
    """
    from pyspark.sql.types import DoubleType, StringType, StructType

    names = [n for n in (docs.columns if keep is None else keep) if n not in (language, score)]
    extra = [] if text in names else [text]
    at = [*names, *extra].index(text)
    schema = StructType([docs.schema[n] for n in names]).add(language, StringType()).add(score, DoubleType())

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sure = np.full(len(batch), UNDETERMINED, dtype=object), np.zeros(len(batch))
            row = 0
            for rows in features(batch.column(at)) if model.families else ():
                langs[row:row + len(rows)], sure[row:row + len(rows)] = model.predict(rows)
                row += len(rows)
            blank = ~np.asarray(batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False), dtype=bool)
            langs[blank], sure[blank] = UNDETERMINED, 0.0
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], pa.array(langs.tolist(), pa.string()),
                                              pa.array(sure)], names=[*names, language, score])

    return docs.select(*names, *extra, has_letter(F.col(text)).alias("__letter")).mapInArrow(task, schema)
