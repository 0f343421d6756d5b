"""Finds secrets in texts: known forms by pattern, unknown ones by how random they look.

Passwords, access keys and hex digests in their usual forms are found by patterns. Other keys
have no form, but their signs follow each other at random, while identifiers, paths and words
are made of syllables. Two Markov models tell these apart: one learns from random strings, one
from ordinary identifiers, and a string is a secret if its signs are far likelier under the
first. Both learn from small labelled samples, which are made by rule below.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Known forms in the order of their report: pattern, group that must have a least length, and that length.
FORMS = {
    "assign": (re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: What the models judge: runs of signs that keys are written with, but for plain words in one case.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
WORD = re.compile(r"[A-Za-z]?([a-z]+|[A-Z]+)")
SIGNS = string.ascii_letters + string.digits + "+/_=-"
#: Mean log-likelihood ratio per sign from which on a string counts as random.
LEAST_RATIO = 2.0

#: Parts of ordinary names and words in several languages; the sample of identifiers is made of them.
PARTS = """account active address after album alpha amount answer archive array author average backup balance batch before binary block board body
border bottom branch bridge browser buffer build button cache calendar camera capital category center change channel chapter character check child
church city class client clock cloud code collection color column comment common company compare complete config connect contact container content
context control copy corner cost count country course create current customer data date debug decimal default delete delivery describe design detail
device dialog different directory display distance document domain double download draft driver dynamic editor element email empty enable engine entry
error event example exchange export extra factory family feature field file filter final first folder font force format forward frame friend function
garden general gallery global graph green group handler header health height hidden history holiday house image import index information initial input
inside install instance integer interface internal island item january journal keyboard kitchen label language large latest layer layout length letter
level library light limit link list local location logger long machine main manager market master match matrix medium member memory menu message method
middle minimum mobile model module monitor month mountain move museum music name native network news normal notes number object offset option order
output owner package page paper parent parser party password path pattern payment people percent person photo picture place player point policy
position power preview price primary print private process product profile program project property protocol provider public purchase quality query
question queue random range reader record reference region register release remote remove render report request reset resource response result return
review river root router sample scale schedule school schema science screen script search second section segment select sender sequence server service
session setting shadow shape share shipping simple single size small social source space special standard start state static station status storage
store stream street string structure student style subject submit summer summary support switch symbol system table target task template terminal test
text theme thread ticket time title today tools total town track traffic transfer travel tree type union unique unit update upload user valid value
vector vendor version video view visible volume water weather website week weight white width window winter word worker world write year zone
Abend Arbeit Auskunft Bahnhof Bewegung Beziehung Bundes Bürger Einheit Entwicklung Erfahrung Fahrzeug Freund Gebäude Geschichte Gesellschaft Gesetz
Gesundheit Grenze Haupt Jahres Kranken Landschaft Leistung Menschen Möglichkeit Nachricht Regierung Schule Sicherheit Sprache Straßen Verwaltung
Versicherung Wirtschaft Wissenschaft Zeitung aujourd bonheur bibliothèque château chemin conseil développement école enseignement entreprise environnement
gouvernement histoire jeunesse journée lumière maison musique naissance ouvrage politique quartier recherche société travail université voyage
actividad ayuntamiento biblioteca camino ciudad compañía conocimiento derecho desarrollo educación empresa escuela gobierno historia iglesia mercado
mundo naturaleza noticias palabra problema pueblo seguridad servicio sociedad trabajo universidad viaje""".split()


@dataclass(frozen=True)
class Markov:
    """How likely each sign follows the two before it."""

    logs: np.ndarray

    @classmethod
    def fit(cls, samples: Iterable[str], trust: float = 100.0) -> "Markov":
        """Counts signs in a sample. Rare contexts lean on the sign before alone, and that on all signs alike."""
        n = len(SIGNS) + 1  # the last one stands for the start
        pairs, triples = np.zeros((n, n)), np.zeros((n, n, n))
        for sample in samples:
            codes = _codes(sample)
            np.add.at(pairs, (codes[1:-1], codes[2:]), 1)
            np.add.at(triples, (codes[:-2], codes[1:-1], codes[2:]), 1)
        shorter = (pairs + 1 / n) / (pairs.sum(1, keepdims=True) + 1)
        return cls(np.log((triples + trust * shorter) / (triples.sum(2, keepdims=True) + trust)))

    def score(self, codes: np.ndarray) -> float:
        """Mean log-likelihood per sign."""
        return float(self.logs[codes[:-2], codes[1:-1], codes[2:]].mean())


_CODE = np.full(128, len(SIGNS), np.int64)
_CODE[[ord(c) for c in SIGNS]] = range(len(SIGNS))


def _codes(text: str) -> np.ndarray:
    """The signs as numbers, behind two starts. Signs that no key is written with are left out."""
    codes = np.frombuffer(text.encode("ascii", "ignore"), np.uint8)
    return np.concatenate([[len(SIGNS)] * 2, _CODE[codes]])


def random_strings(n: int = 6000, seed: int = 1) -> list[str]:
    """The sample of secrets: strings drawn at random from the alphabets that keys are written with. None of them is real."""
    rng = random.Random(seed)
    letters, digits = string.ascii_letters, string.digits
    alphabets = [letters + digits, letters + digits + "+/", letters + digits + "_-", string.ascii_lowercase + digits,
                 string.ascii_uppercase + digits, "0123456789abcdef"]
    return ["".join(rng.choices(alphabets[k % len(alphabets)], k=rng.randrange(16, 65))) for k in range(n)]


def identifiers(parts: Iterable[str] = PARTS, n: int = 12000, seed: int = 2) -> list[str]:
    """The sample of ordinary strings: names, paths, slugs, long words, dates and numbers as texts and code hold them."""
    rng, parts = random.Random(seed), list(parts)
    year = lambda: f"{rng.randrange(1980, 2030)}-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02}"
    number = lambda: str(rng.randrange(10 ** rng.randrange(1, 17)))
    forms = [lambda w: "_".join(w).lower(), lambda w: "-".join(w).lower(), lambda w: "/".join(w).lower(), lambda w: "".join(x.capitalize() for x in w),
             lambda w: w[0].lower() + "".join(x.capitalize() for x in w[1:]), lambda w: "".join(w).lower(), lambda w: "_".join(w).upper(),
             lambda w: "-".join([year(), *w]).lower(), lambda w: "/".join([*w, year().replace("-", "/")]), lambda w: "_".join([*w, number()]),
             lambda w: "".join(w).capitalize() + str(rng.randrange(100)), lambda w: "-".join([number(), number(), *w[:1]]), lambda w: number() + number(),
             lambda w: rng.choice("-=_+/") * rng.randrange(16, 40)]
    return [forms[k % len(forms)](rng.choices(parts, k=rng.randrange(2, 6))) for k in range(n)]


@dataclass(frozen=True)
class Judge:
    """Compares a string under both models."""

    secret: Markov
    ordinary: Markov
    least: float = LEAST_RATIO

    @classmethod
    def train(cls, secrets: Iterable[str] | None = None, ordinary: Iterable[str] | None = None) -> "Judge":
        """Learns from two labelled samples, by default those made by rule."""
        return cls(Markov.fit(random_strings() if secrets is None else secrets), Markov.fit(identifiers() if ordinary is None else ordinary))

    def ratio(self, text: str) -> float:
        codes = _codes(text)
        return self.secret.score(codes) - self.ordinary.score(codes)

    def is_secret(self, text: str) -> bool:
        return not WORD.fullmatch(text) and self.ratio(text) >= self.least


def spans(text: str, judge: Judge) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all secrets in order; kind "random" is what only the models find.

    Strings that touch a known form are not judged again.
    """
    known = sorted((m.start(), k, m.end()) for k, (pattern, group, least) in enumerate(FORMS.values())
                   for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least)
    found, behind, reached = [], 0, 0  # known forms that start before the string, and where the furthest of them ends
    for m in CANDIDATE.finditer(text):
        while behind < len(known) and known[behind][0] < m.end():
            reached = max(reached, known[behind][2])
            behind += 1
        if reached <= m.start() and judge.is_secret(m[0]):
            found.append((m.start(), len(FORMS), m.end()))
    kinds = [*FORMS, "random"]
    return [(kinds[k], start, end) for start, k, end in sorted(known + found)]


def find_secrets(docs: DataFrame, judge: Judge | None = None) -> DataFrame:
    """``doc_id, secrets`` for every document: kind, start and end of each secret in its whole text.

    Places are code points, the end exclusive. A null or empty text has no secrets.
    """
    judge = judge or Judge.train()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in spans(text.as_py() or "", judge)] for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, kind)], ["doc_id", "secrets"])

    return (docs.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(run, "doc_id bigint, secrets array<struct<kind: string, start: bigint, end: bigint>>"))


def summarize(found: DataFrame) -> DataFrame:
    """Per document the number of secrets of each known form, a digest of their places, and all places as text."""
    forms = ", ".join(f"'{form}'" for form in FORMS)
    written = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    return found.selectExpr("doc_id", *[f"CAST(size(filter(secrets, s -> s.kind = '{form}')) AS bigint) AS n_{form}" for form in FORMS],
                            f"sha2({written(f'filter(secrets, s -> s.kind IN ({forms}))')}, 256) AS base_sha256", f"{written('secrets')} AS spans")


def document_secrets(spark, sf_dir: str) -> DataFrame:
    """The secrets in every document."""
    return summarize(find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet")))
