"""Find credentials in texts: a random forest removes look-alikes from the candidates.

Every long run of key characters with a digit is a candidate, and so is every
value of eight or more characters after the name of a credential. The forest sees
its length, how often letters, digits and signs alternate, how much of it is
dictionary words, whether it lies in a path, and the words before it. It learns
from labelled findings; ``example_findings`` makes up a set of known kinds.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame

from civicflow.llm.bpe import slices
from civicflow.llm.common import map_batches, texts_of

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.~-]{16,}")
#: A value after the name of a credential, up to the closing quote, a blank or the next field of a query string.
NAMED = re.compile(
    r"""(?i:passw(?:or)?d|passphrase|passcode|(?<![a-z])pass|pwd|secret|token|(?:api|access|private).?key|(?<![a-z])auth|bearer|credential)"""
    r"""s?(?:[A-Z_\d-][\w-]{0,20})?["']?[ \t]{0,8}(?:=>|:=|==|[=:])[ \t]{0,8}"""
    r"""(?:(["'])(?P<quoted>(?:(?!\1)\S){8,})|(?P<bare>[^\s"'](?:(?!&\w+=)[^\s"']){7,}))""")
#: Characters before a candidate that are its context.
CONTEXT = 40
MASK = "[secret]"

#: Words that make up identifiers, paths and file names rather than keys.
DICTIONARY = re.compile(
    "access|account|archive|article|asset|backup|build|cache|category|config|content|data|default|detail|document|"
    "download|error|example|export|file|group|home|image|index|install|item|library|list|local|main|model|module|"
    "news|number|object|order|page|photo|product|profile|project|public|release|report|request|resource|result|"
    "server|service|session|share|source|static|system|table|target|template|test|thumb|type|update|upload|user|"
    "version|video|view|world", re.I)
#: Words before a value that name it a credential, and those that name it a harmless identifier.
CREDENTIAL = re.compile(r"pass(?:word|wd|phrase)?|pwd|secret|token|api.?key|access.?key|private|auth|bearer|credential", re.I)
HARMLESS = re.compile(r"commit|sha\d*|md5|checksum|digest|hash|uuid|guid|etag|revision|version|build|isbn|order|invoice|card|phone|id", re.I)
#: Long ones are rare in words.
CONSONANTS = re.compile("[b-df-hj-np-tv-xz]+", re.I)
UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.I)

#: Trees, examples of each kind to learn from, and the share of trees that must call a finding a secret.
TREES, EXAMPLES, THRESHOLD = 40, 300, 0.5


def features(value: str, before: str) -> list[float]:
    """What the forest sees of a candidate and the text before it."""
    n, kinds = len(value), ["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-" for c in value]
    share = Counter(kinds)
    counts = np.array(list(Counter(value).values())) / n
    near = before[-CONTEXT:]
    named = list(CREDENTIAL.finditer(near[-24:]))
    return [
        min(n, 400), sum(a != b for a, b in zip(kinds, kinds[1:])) / n, share["a"] / n, share["A"] / n, share["0"] / n,
        share["-"] / n, float(-(counts * np.log2(counts)).sum()),
        sum(map(len, DICTIONARY.findall(value))) / n, value.count("/") + near.endswith(("/", "://")), value.count("."),
        float(bool(UUID.fullmatch(value))), float(bool(re.fullmatch("[0-9a-fA-F]+", value))),
        float(bool(named)), float(bool(HARMLESS.search(near[-16:])) and not named),
        float(near.rstrip(" \"'").endswith(("=", ":")) or "=" in value[:-2]),
        max(map(len, CONSONANTS.findall(value)), default=0), (value[0] in "$<{[(%*") + (value[-1] in ">})]%*"),
        float(value.startswith(("AKIA", "ASIA", "ghp_", "gho_", "sk_live", "sk-", "xox", "AIza", "eyJ", "glpat-")))]


def example_findings(per_kind: int = EXAMPLES, seed: int = 11) -> list[tuple[str, str, int]]:
    """Made-up findings as (value, text before it, 1 for a secret), the same number of every kind."""
    r = random.Random(seed)
    some = lambda chars, low, high=None: "".join(r.choices(chars, k=r.randint(low, high or low)))
    word = lambda: some(string.ascii_lowercase, 2, 9)
    prose = lambda: " ".join(word() for _ in range(r.randint(0, 6))) + " "
    low_hex, mixed, capital = "0123456789abcdef", string.ascii_letters + string.digits, string.ascii_uppercase + string.digits
    named = lambda: prose() + r.choice(["password", "passwd", "token", "secret", "api_key", "apikey", "auth_token"]) + r.choice(
        ["=", " = ", ": ", " = \"", "=\"", ":"])
    signs = "!@#$%^&*?+-_"
    plain = ("required optional undefined forgotten something everything incorrect protected available characters generated "
             "encrypted disabled username function returned security authentication different important information remember "
             "invalid_request expired_token Settings Recovery Management Protection").split()
    common = ["image", "config", "static", "archive", "release", "report", "upload", "article", "product", "version"]
    kinds = {
        1: [lambda: ("AKIA" + some(capital, 16), prose()), lambda: ("ghp_" + some(mixed, 36), prose()),
            lambda: (some(low_hex, 16, 64), named()), lambda: (some(mixed, 16, 48), named()),
            lambda: (some(mixed + "+/", 40), r.choice([named, prose])()),
            lambda: (r.choice(["password=", "token=", "secret="]) + some(low_hex, 12, 40), prose()),
            lambda: (some(mixed, 8, 15), named()), lambda: (word() + some(string.ascii_lowercase, 3) + some(string.digits, 3, 5), named()),
            lambda: (some(mixed, 4, 10) + some(signs, 1, 2) + some(mixed + signs, 3, 8), named()),
            lambda: (some(string.ascii_letters, 8, 15), named()), lambda: (some(string.ascii_lowercase, 8, 15), named()),
            lambda: ("eyJ" + some(mixed, 20, 40) + "." + some(mixed, 40, 90) + "." + some(mixed, 43), prose())],
        0: [lambda: (r.choice(plain), named()), lambda: (r.choice(plain) + r.choice(["/", "-", "_", "."]) + r.choice(plain), named()),
            lambda: (r.choice(["${%s}", "<%s>", "{{%s}}", "%s()", "[%s]", "$(%s)", "%%%s%%"]) % r.choice([str, str.upper])(
                r.choice(plain) + r.choice(["", "_1", "_key"])), named()),
            lambda: (some("*", 8, 16), named()),
            lambda: ("-".join(some(low_hex, k) for k in (8, 4, 4, 4, 12)), prose()),
            lambda: (some(low_hex, 32, 64), prose() + r.choice(["commit ", "sha256:", "md5 ", "checksum ", "revision ", "etag "])),
            lambda: (some(string.digits, 16, 24), prose()),
            lambda: ("/".join([*r.sample(common, 2), word(), some(string.digits, 1, 8)]) + ".html", prose() + r.choice(["", "http://"])),
            lambda: ("-".join([word(), r.choice(common), word(), some(string.digits, 1, 4)]) + "-page-one", prose()),
            lambda: (f"20{r.randint(10, 29)}-0{r.randint(1, 9)}-1{r.randint(0, 9)}T1{r.randint(0, 9)}.{some(string.digits, 4)}", prose()),
            lambda: (some("=-_.", 16, 60) + some(string.digits, 1, 2), prose()),
            lambda: (some(string.ascii_lowercase, 15, 26) + some(string.digits, 1), prose())]}
    return [(*make(), label) for label, makers in kinds.items() for make in makers for _ in range(per_kind)]


class Forest:
    """Random forest over numeric features; a tree is a list of (feature, limit, left, right, share of secrets)."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = 10, seed: int = 5):
        self.random, self.trees = np.random.default_rng(seed), []
        for _ in range(trees):
            chosen, nodes = self.random.integers(0, len(x), len(x)), []
            self._grow(nodes, x[chosen], y[chosen], depth)
            self.trees.append(nodes)

    def _grow(self, nodes: list, x: np.ndarray, y: np.ndarray, depth: int) -> int:
        at, mean = len(nodes), float(y.mean())
        nodes.append((0, np.inf, at, at, mean))
        if not depth or mean in (0.0, 1.0) or len(y) < 4:
            return at
        best = (np.inf, 0, 0.0)
        for feature in self.random.choice(x.shape[1], 4, replace=False):
            order = np.argsort(x[:, feature], kind="stable")
            v, hits, n = x[order, feature], np.cumsum(y[order]), np.arange(1, len(y) + 1)
            left, right = hits[:-1] / n[:-1], (hits[-1] - hits[:-1]) / n[:-1][::-1]
            impurity = np.where(v[1:] > v[:-1], left * (1 - left) * n[:-1] + right * (1 - right) * n[:-1][::-1], np.inf)
            i = int(impurity.argmin())
            best = min(best, (float(impurity[i]), int(feature), float(v[i] + v[i + 1]) / 2))
        if best[0] == np.inf:
            return at
        low = x[:, best[1]] <= best[2]
        if low.all():  # the limit was rounded up to the larger value
            return at
        nodes[at] = (*best[1:], self._grow(nodes, x[low], y[low], depth - 1),
                     self._grow(nodes, x[~low], y[~low], depth - 1), mean)
        return at

    def probability(self, x: list[float]) -> float:
        """Mean share of secrets among the leaves that the candidate falls into."""
        total = 0.0
        for nodes in self.trees:
            at = 0
            while True:
                feature, limit, left, right, mean = nodes[at]
                if left == right:
                    break
                at = left if x[feature] <= limit else right
            total += mean
        return total / len(self.trees)


def train(findings: list[tuple[str, str, int]] | None = None) -> Forest:
    """A forest from labelled findings (value, text before it, label); made-up examples by default."""
    findings = findings or example_findings()
    return Forest(np.array([features(v, b) for v, b, _ in findings]), np.array([label for *_, label in findings], float))


def findings_in(text: str, forest: Forest) -> list[tuple[int, int, float]]:
    """Candidates as (start, end, probability), none overlapping another.

    A name and its equals sign in front are not part of the secret. Secrets that
    overlap become one; of other overlapping candidates the likelier one stays.
    """
    out = []
    for found in NAMED.finditer(text):
        kind = "quoted" if found["quoted"] else "bare"
        value, start = found[kind] if kind == "quoted" else found[kind].rstrip(".,;)"), found.start(kind)
        if len(value) >= 8:
            out.append((start, start + len(value), forest.probability(features(value, text[max(0, start - CONTEXT):start]))))
    for found in CANDIDATE.finditer(text):
        value = found[0].rstrip(".=-")
        if any(c.isdigit() for c in value):
            start = found.start()
            name = re.match(r"[A-Za-z_.-]+=", value)
            skip = name.end() if name else 0
            before = text[max(0, start - CONTEXT):start + skip]
            if len(value) - skip >= 8:
                out.append((start + skip, start + len(value), forest.probability(features(value[skip:], before))))
    apart = []
    for a, b, p in sorted(out):
        if not apart or a >= apart[-1][1]:
            apart.append((a, b, p))
        elif min(p, apart[-1][2]) >= THRESHOLD:
            apart[-1] = (apart[-1][0], max(b, apart[-1][1]), max(p, apart[-1][2]))
        elif p > apart[-1][2]:
            apart[-1] = (a, b, p)
    return apart


def scan(docs: DataFrame, forest: Forest) -> DataFrame:
    """One row for every candidate in every whole text.

    Returns ``doc_id``, ``start`` and ``end`` (code points), ``probability``
    and ``is_secret``. Null and empty texts have no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def start():
        def work(batch):
            rows = [(doc_id, a, b, p, p >= THRESHOLD) for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch))
                    for a, b, p in findings_in(text, shared.value)]
            if rows:
                yield dict(zip(("doc_id", "start", "end", "probability", "is_secret"), zip(*rows)))
        return work

    return map_batches(docs.select("doc_id", "text"), start,
                       "doc_id long, start long, end long, probability double, is_secret boolean")


def redact(docs: DataFrame, forest: Forest) -> DataFrame:
    """All columns of ``docs``, secrets in ``text`` replaced by a mask; a null text stays null."""
    shared, columns = docs.sparkSession.sparkContext.broadcast(forest), docs.columns

    def masked(text: str | None) -> str | None:
        for a, b, p in reversed(findings_in(text or "", shared.value)):
            if p >= THRESHOLD:
                text = text[:a] + MASK + text[b:]
        return text

    def start():
        def work(batch):
            for part in slices(batch, 1024):
                yield dict(zip(columns, part.columns)) | {"text": [masked(t.as_py()) for t in part.column("text")]}
        return work

    return map_batches(docs, start, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields))
