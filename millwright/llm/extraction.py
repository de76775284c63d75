"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of blocks. A bidirectional LSTM reads for each block the
tags around it and hashed counts of its words, so that it judges every block
by what stands before and after it on the whole page. It learns from a sample
of the pages, whose blocks a rule labels by the meaning of their tags. The
sample is varied: containers get other common names, and blocks are added in
containers that the pages at hand may lack, such as comments or notices.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.page_blocks import Block, page_blocks

#: Pages to learn from, at most, and their largest size and number of blocks.
TRAINING_PAGES, TRAINING_CHARS, TRAINING_BLOCKS = 400, 100_000, 60
PATH_HASHES, WORD_HASHES, INPUTS, STATES = 2_048, 32, 24, 16
EPOCHS, STEP, SEED = 12, 0.02, 3
#: Blocks that are labelled at once.
BLOCKS_AT_ONCE = 20_000

MAIN = frozenset("article main #content #article #main #post #entry #story".split())
ASIDE = frozenset(
    "nav footer aside form menu dialog button select #ad #ads #advert #advertisement #banner "
    "#breadcrumb #breadcrumbs #comment #comments #consent #cookie #cookies #footer #header #menu #modal "
    "#nav #navbar #navigation #newsletter #notice #popup #promo #related #replies #search #share #sidebar "
    "#social #sponsored #subscribe #toolbar #widget".split()
)


def by_rule(blocks: list[Block]) -> np.ndarray:
    """Which blocks are main text by the names of the containers around them."""
    paths = [set(block.path) for block in blocks]
    inside = [bool(path & MAIN) for path in paths]
    beside = [bool(path & ASIDE) or ("header" in path and not path & MAIN) for path in paths]
    anywhere = not any(i and not b for i, b in zip(inside, beside, strict=True))
    return np.array([(i or anywhere) and not b for i, b in zip(inside, beside, strict=True)], float)


#: What may stand in place of a paragraph.
PARAGRAPHS = [
    ("ul", "li"), ("ol", "li"), ("blockquote", "p"), ("blockquote",), ("pre",), ("h2",), ("h3",), ("div",),
    ("section", "p"), ("div", "p"), ("table", "tr", "td"), ("table", "tbody", "tr", "td"), ("dl", "dd"),
    ("figure", "figcaption"), ("header", "h1"), ("table", "tr", "th"), ("dl", "dt"), ("h4",),
]


def varied(blocks: list[Block], rng: random.Random) -> list[Block]:
    """The page with other names for its parts and blocks in new places beside its main text."""
    blocks = [
        Block((*b.path[:-1], *rng.choice(PARAGRAPHS)), b.text) if b.path[-1:] == ("p",) and rng.random() < 0.3 else b
        for b in blocks
    ]
    main = rng.choice([("article",), ("main",), ("div", *rng.sample(sorted(MAIN - {"article", "main"}), 1))])
    renamed = [
        Block(tuple(x for name in b.path for x in (main if name in ("article", "main") else (name,))), b.text)
        for b in blocks
    ]
    for _ in range(rng.randint(0, 6)):
        name = rng.choice(sorted(ASIDE) + ["header"])
        outer = ("html", "body", *(main if name != "header" and rng.random() < 0.4 else ()))
        own = (rng.choice(("div", "section", "ul")), name) if name[0] == "#" else (name,)
        inner = rng.choice(((), ("p",), ("ul", "li"), ("div", "p"), ("h2",)))
        at = rng.randint(0, len(renamed))
        texts = [rng.choice(blocks).text for _ in range(rng.randint(1, 4))]
        renamed[at:at] = [Block((*outer, *own, *inner), text) for text in texts]
    return renamed


def _inputs(blocks: list[Block]) -> tuple[list[tuple[str, ...]], np.ndarray]:
    """The blocks' paths, and shares of their words by hash with their length."""
    words = np.zeros((len(blocks), WORD_HASHES + 1))
    for row, block in zip(words, blocks, strict=True):
        hashes = [h % WORD_HASHES for h in map(crc32, block.text.encode().split())]
        row[:-1] = np.bincount(hashes, minlength=WORD_HASHES) / len(hashes)
        row[-1] = np.log1p(len(hashes)) / 4
    return [block.path for block in blocks], words


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(x: np.ndarray, own: np.ndarray, past: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, list]:
    """One direction of the LSTM over ``x`` (step, page, input): states, and what training needs."""
    given = x @ own + bias
    state, cell = np.zeros((x.shape[1], STATES)), np.zeros((x.shape[1], STATES))
    states, kept = np.empty((len(x), x.shape[1], STATES)), []
    for t, step in enumerate(given):
        z = step + state @ past
        gates, new = _sigmoid(z[:, : 3 * STATES]), np.tanh(z[:, 3 * STATES :])
        take, keep, show = np.split(gates, 3, axis=1)
        before, cell = (state, cell), keep * cell + take * new
        shown = np.tanh(cell)
        state = states[t] = show * shown
        kept.append((take, keep, show, new, shown, *before))
    return states, kept


def _unread(slope: np.ndarray, x: np.ndarray, kept: list, own: np.ndarray, past: np.ndarray):
    """Gradients of ``_read`` for its inputs and weights, given those of its states."""
    dz = np.empty((len(x), x.shape[1], 4 * STATES))
    past_slope = np.zeros_like(past)
    d_state = d_cell = np.zeros((x.shape[1], STATES))
    for t in range(len(x) - 1, -1, -1):
        take, keep, show, new, shown, state, cell = kept[t]
        d_state = d_state + slope[t]
        d_cell = d_cell + d_state * show * (1 - shown**2)
        dz[t] = np.concatenate(
            [
                d_cell * new * take * (1 - take),
                d_cell * cell * keep * (1 - keep),
                d_state * shown * show * (1 - show),
                d_cell * take * (1 - new**2),
            ],
            axis=1,
        )
        past_slope += state.T @ dz[t]
        d_state, d_cell = dz[t] @ past.T, d_cell * keep
    return dz @ own.T, np.einsum("tbi,tbz->iz", x, dz), past_slope, dz.sum((0, 1))


class BlockLabeller:
    """The network; ``weights`` by name."""

    def __init__(self) -> None:
        rng = np.random.default_rng(SEED)
        shapes = {"path": (PATH_HASHES, INPUTS), "words": (WORD_HASHES + 1, INPUTS), "out": (2 * STATES,)}
        for way in ("ahead", "back"):
            shapes |= {f"{way}_own": (INPUTS, 4 * STATES), f"{way}_past": (STATES, 4 * STATES)}
            shapes[f"{way}_bias"] = (4 * STATES,)
        self.weights = {name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
        self.weights["bias"] = np.zeros(1)

    def _forward(self, pages: list[tuple[list[tuple[str, ...]], np.ndarray]]) -> dict:
        w = self.weights
        sizes = np.array([len(paths) for paths, _ in pages])
        steps = np.arange(sizes.max())[:, None]
        there = steps < sizes
        turned = np.where(there, sizes - 1 - steps, steps)  # each page backwards, its end staying in place
        known = {path: i for i, path in enumerate({path for paths, _ in pages for path in paths})}
        names = [(i, crc32(name.encode()) % PATH_HASHES) for path, i in known.items() for name in set(path)]
        row, column = np.array(names, int).reshape(-1, 2).T
        vectors = np.zeros((len(known), INPUTS))
        np.add.at(vectors, row, w["path"][column])
        path = np.zeros(there.shape, int)
        words = np.zeros((*there.shape, WORD_HASHES + 1))
        for page, (paths, own) in enumerate(pages):
            path[: len(paths), page] = [known[p] for p in paths]
            words[: len(paths), page] = own
        x = np.where(there[:, :, None], vectors[path] + words @ w["words"], 0)
        each = np.arange(len(pages))
        ahead, kept_ahead = _read(x, w["ahead_own"], w["ahead_past"], w["ahead_bias"])
        back, kept_back = _read(x[turned, each], w["back_own"], w["back_past"], w["back_bias"])
        both = np.concatenate([ahead, back[turned, each]], axis=2)
        main = _sigmoid(both @ w["out"] + w["bias"])
        return locals()

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        labels = [np.empty(0, bool)] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
        while order:
            some = [order.pop()]
            while order and len(pages[some[0]]) * len(some) < BLOCKS_AT_ONCE:
                some.append(order.pop())
            main = self._forward([_inputs(pages[i]) for i in some])["main"]
            for column, i in enumerate(some):
                labels[i] = main[: len(pages[i]), column] >= 0.5
        return labels

    def _slopes(self, pages: list, wanted: list[np.ndarray]) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(pages)
        there, turned, each = f["there"], f["turned"], f["each"]
        error = np.zeros(there.shape)
        for page, labels in enumerate(wanted):
            error[: len(labels), page] = f["main"][: len(labels), page] - labels
        error /= there.sum()
        slope = error[:, :, None] * w["out"]
        x = f["x"]
        ahead = _unread(slope[:, :, :STATES], x, f["kept_ahead"], w["ahead_own"], w["ahead_past"])
        back = _unread(
            slope[:, :, STATES:][turned, each], x[turned, each], f["kept_back"], w["back_own"], w["back_past"]
        )
        dx = np.where(there[:, :, None], ahead[0] + back[0][turned, each], 0)
        vectors, path = np.zeros_like(f["vectors"]), np.zeros_like(w["path"])
        np.add.at(vectors, f["path"], dx)
        np.add.at(path, f["column"], vectors[f["row"]])
        slopes = {"path": path, "words": np.einsum("tbi,tbz->iz", f["words"], dx)}
        slopes |= {"out": np.einsum("tb,tbs->s", error, f["both"]), "bias": error.sum(keepdims=True)[0]}
        for way, (_, *own) in (("ahead", ahead), ("back", back)):
            slopes |= dict(zip((f"{way}_own", f"{way}_past", f"{way}_bias"), own, strict=True))
        return slopes

    def train(self, pages: list[list[Block]]) -> None:
        """Learn to label blocks as ``by_rule`` does, from the pages and their variations."""
        rng = random.Random(SEED)
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        step = 0
        for _ in range(EPOCHS if pages else 0):
            made = [varied(page, rng) if rng.random() < 0.8 else page for page in pages]
            made = [page[:TRAINING_BLOCKS] if rng.random() < 0.5 else page[-TRAINING_BLOCKS:] for page in made]
            rng.shuffle(made)
            for start in range(0, len(made), 40):
                batch = made[start : start + 40]
                step += 1
                slopes = self._slopes([_inputs(page) for page in batch], [by_rule(page) for page in batch])
                for name, slope in slopes.items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.001 * (slope**2 - square[name])
                    size = np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8
                    self.weights[name] -= STEP * mean[name] / (1 - 0.9**step) / size


def train_labeller(pages: DataFrame) -> BlockLabeller:
    """A labeller trained on at most ``TRAINING_PAGES`` of the ``html`` pages.

    A hash of the whole row picks the pages, so equal pages can be picked too.
    Of very long ones, only the beginning is learned from.
    """
    share = TRAINING_PAGES / max(1, pages.count())
    picked = F.pmod(F.xxhash64("page_id", "url", "html"), F.lit(1_000_000)) < 900_000 * share
    html = F.left("html", F.lit(TRAINING_CHARS)).alias("html")
    sample = pages.where(picked).select(html).sort("html").limit(TRAINING_PAGES).collect()
    # Rows that are all the same are picked together or not at all.
    sample = sample or pages.select(html).limit(TRAINING_PAGES).collect()
    blocks = [page_blocks(row.html) for row in sample]
    ends = 2 * TRAINING_BLOCKS  # training only looks at the ends of a page
    blocks = [x if len(x) <= ends else x[:TRAINING_BLOCKS] + x[-TRAINING_BLOCKS:] for x in blocks if x]
    labeller = BlockLabeller()
    # Few pages are learned from more often, each time in another variation.
    labeller.train(blocks * (TRAINING_PAGES // max(1, len(blocks))))
    return labeller


def extract_text(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """The main text of every page, its blocks joined by line ends.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are
    ignored. Returns ``page_id``, ``url``, ``text`` and ``n_chars``. Null and
    empty pages, and pages without main text, have an empty text.
    """
    labeller = labeller or train_labeller(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                blocks = [page_blocks(html.as_py()) for html in part.column(2)]
                texts = [
                    "\n".join(b.text for b, main in zip(page, labels, strict=True) if main)
                    for page, labels in zip(blocks, labeller.label(blocks), strict=True)
                ]
                made = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], *made], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def run_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of the whole ``pages`` table."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
