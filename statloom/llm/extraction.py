"""Main-text extraction from web pages, using per-host consensus on the article's DOM path.

Each page scores its containers and votes for the DOM path (tags and classes) of the best one. Spark aggregates the
votes per host. A path wins if most of the pages that contain it voted for it, so a host may have one consensus path per
template. A second pass extracts the text at those paths, which corrects pages where, say, comments outscore the article.

Only paths are shuffled, after partial aggregation in each task. Pages are shuffled only if the consensus table is too
large to broadcast, and pages of large hosts are never shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.markup import CONTAINER_TAGS, HEADING_TAGS, BlockElement, ParsedPage
from statloom.operators.joins import join_skewed_lookup
from statloom.operators.ranking import top_k_per_group
from statloom.workspace import materialize

MIN_VOTES = 2
PATHS_PER_HOST = 16
PATH_STEPS = 5
# A list or wrapper whose link density exceeds this threshold is treated as a menu.
MENU_LINK_DENSITY = 0.75
# Weight of a container's child scores, and score multipliers for being an <article> or following the headline.
_INHERITED = 0.6
_ARTICLE_BONUS = 4
_HEADLINE_BONUS = 4
_DIGITS = re.compile(r"\d+")
_CONTENT_NAME_PATTERN = re.compile(
    "(?!.*(?:comment|kommentare|comentarios|related)).*(?:article|content|entry|post|story)",
    re.IGNORECASE,
)
_ARTICLE_SCHEMA = "struct<text: string, path: string, by_consensus: boolean>"


def _iter_self_and_ancestors(node: BlockElement | None) -> Iterator[BlockElement]:
    while node:
        yield node
        node = node.parent


def _build_dom_paths(node: BlockElement) -> tuple[str, str]:
    """Return the last steps of a node's DOM path in exact and generalised form (first class only, digits masked)."""
    steps = list(islice(_iter_self_and_ancestors(node), PATH_STEPS))[::-1]
    generalised = ">".join(".".join((step.tag, *step.names[:1])) for step in steps)
    return ">".join(
        ".".join((step.tag, *sorted(step.names))) for step in steps
    ), "~" + _DIGITS.sub("#", generalised)


class _Page:
    """A page's non-boilerplate text blocks and containers, with a content score for each container."""

    def __init__(self, html: str | None):
        parsed = ParsedPage(html or "")
        self._boxes = self._outside_furniture(parsed)
        self._blocks = [block for block in parsed.blocks if block.box in self._boxes]
        self._headline = next(
            (block for block in self._blocks if block.box.tag == "h1"), None
        )
        self._twins, self.scores = Counter(), {}
        self._score()

    @staticmethod
    def _outside_furniture(parsed: ParsedPage) -> dict[BlockElement, BlockElement]:
        """Map each non-boilerplate node to its nearest container, which may be the node itself."""
        text_len = Counter()
        link_len = Counter()
        prose_len = Counter()
        h1_ancestors = set()
        main_wrappers = set()
        for node, text, link_chars in parsed.blocks:
            text_len[node] += len(text)
            link_len[node] += link_chars
            prose_len[node] += 0 if node.tag in HEADING_TAGS else len(text) - link_chars
        for node in reversed(parsed.boxes):
            for totals in (text_len, link_len, prose_len):
                totals[node.parent] += totals[node]
            if node.tag == "h1" or node in h1_ancestors:
                h1_ancestors.add(node.parent)
            if (
                node.tag == "main"
                or node in main_wrappers
                or node.tag == "article"
                and node in h1_ancestors
            ):
                main_wrappers.update((node, node.parent))
        containers = {None: None}
        header_containers = {}
        in_article = set()
        for node in parsed.boxes:
            if node.tag in ("article", "main") or node.parent in in_article:
                in_article.add(node)
            if node.parent in header_containers and not node.furniture:
                (containers if node.tag in HEADING_TAGS else header_containers)[
                    node
                ] = header_containers[node.parent]
            if node.parent not in containers:
                continue
            # Some sites wrap the whole page in a form, or in an element named after the adjacent sidebar.
            is_content = bool(
                node.furniture and _CONTENT_NAME_PATTERN.match(" ".join(node.names))
            )
            has_most_prose = (
                node.tag in CONTAINER_TAGS and 2 * prose_len[node] > prose_len[None]
            )
            is_page_wrapper = (
                node in main_wrappers
                or has_most_prose
                and (is_content or node in h1_ancestors)
            )
            is_menu = (
                node.tag in ("div", "ol", "section", "table", "td", "ul")
                and node not in h1_ancestors
            )
            is_menu = (
                is_menu
                and link_len[node] > MENU_LINK_DENSITY * text_len[node]
                and prose_len[node] * 2 <= prose_len[None]
            )
            if is_page_wrapper or not (node.furniture or is_menu):
                containers[node] = (
                    node if node.tag in CONTAINER_TAGS else containers[node.parent]
                )
            elif node.furniture == {"header"} and (is_content or node in in_article):
                header_containers[node] = containers[node.parent]
        del containers[None]
        return containers

    def _score(self) -> None:
        """Score each container by its non-link text length plus a fraction of its best group of similar children."""
        direct_scores = Counter()
        group_scores = Counter()
        child_scores = Counter()
        for node, text, link_chars in self._blocks:
            direct_scores[self._boxes[node]] += len(text) - link_chars
        parents = {node.parent for node in self._boxes}
        for node in reversed(
            [node for node, container in self._boxes.items() if node is container]
        ):
            self.scores[node] = direct_scores[node] + _INHERITED * child_scores[node]
            if node.parent and self.scores[node]:
                # Don't group unnamed wrappers: they look identical even when their content is unrelated.
                is_groupable = (
                    node.names or node.tag == "section" or node not in parents
                )
                parent_container = self._boxes[node.parent]
                group_key = self._kind(node) if is_groupable else node
                self._twins[group_key] += 1
                group_scores[group_key] += self.scores[node]
                child_scores[parent_container] = max(
                    child_scores[parent_container], group_scores[group_key]
                )
        for node in self.scores:
            self.scores[node] *= _ARTICLE_BONUS if node.tag == "article" else 1
        if self._headline:
            following = self._blocks[self._blocks.index(self._headline) :]
            lead = next(
                (block for block in following if block.box.tag == "p"),
                following[:2][-1],
            )
            self.scores[self._boxes[lead.box]] *= _HEADLINE_BONUS

    def _kind(self, node: BlockElement) -> tuple:
        return self._boxes[node.parent], node.tag, node.names

    def best(self) -> BlockElement | None:
        """Return the top-scoring container, expanded to its enclosing <article> or to cover similar siblings."""
        best = max(self.scores, key=self.scores.get)
        if not self.scores[best]:
            return None
        if article := next(
            (node for node in _iter_self_and_ancestors(best) if node.tag == "article"),
            None,
        ):
            return article
        return (
            self._boxes[best.parent]
            if best.parent and self._twins[self._kind(best)] > 1
            else best
        )

    def ballot(self) -> list[dict]:
        """Return each candidate path and whether the page votes for it, or an empty list if there is no article."""
        best = self.best()
        best_paths = _build_dom_paths(best) if best else ()
        candidate_paths = (
            {path for node in self.scores for path in _build_dom_paths(node)}
            if best
            else ()
        )
        return [
            {"path": path, "chosen": path in best_paths} for path in candidate_paths
        ]

    def article(self, winners: Sequence[str]) -> dict:
        """Extract the text at the first matching path in `winners`, falling back to the page's best container.

        The best container takes precedence if it is nested in the match and its path is also in `winners`, which can
        happen with a less common template.
        """
        nodes_by_path = {
            path: node
            for node in sorted(self.scores, key=self.scores.get)
            for path in _build_dom_paths(node)
        }
        consensus = next(
            (nodes_by_path[path] for path in winners if path in nodes_by_path), None
        )
        best = self.best()
        if (
            consensus in _iter_self_and_ancestors(best)
            and _build_dom_paths(best)[0] in winners
        ):
            consensus = best
        if not (container := consensus or best):
            return {"text": "", "path": None, "by_consensus": False}
        subtree = {container}
        subtree.update(
            node
            for node in reversed(self.scores)
            if node.parent and self._boxes[node.parent] in subtree
        )
        blocks = [block for block in self._blocks if self._boxes[block.box] in subtree]
        if blocks and not any(block.box.tag == "h1" for block in blocks):
            # Include a headline just before the container, unless it is a link, which usually means the site name.
            preceding = self._blocks[: self._blocks.index(blocks[0])][-2:]
            blocks = [
                block
                for block in preceding
                if block.box.tag == "h1" and not block.linked
            ] + blocks
        text = "\n\n".join(block.text for block in blocks)
        return {
            "text": text,
            "path": _build_dom_paths(container)[0],
            "by_consensus": consensus is not None,
        }


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without user info, port or "www.", or null if it has no host."""
    return F.nullif(
        F.regexp_extract(
            F.lower(url), r"^[^/?#]*//(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)", 1
        ),
        F.lit(""),
    )


def find_consensus_paths(pages: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return (host, paths, votes) for each host in `pages` (url, html) that has consensus paths, listed best first.

    A path needs at least `min_votes` votes, from more than half of the pages that contain it. Exact paths rank above
    generalised ones. The result can be saved and reused for later pages from the same hosts.
    """
    arrow_type = pa.list_(pa.struct({"path": pa.string(), "chosen": pa.bool_()}))

    @F.arrow_udf("array<struct<path: string, chosen: boolean>>")
    def compute_path_votes(html: pa.Array) -> pa.Array:
        return pa.array([_Page(page.as_py()).ballot() for page in html], arrow_type)

    valid_pages = pages.select(
        extract_host(F.col("url")).alias("host"), "html"
    ).dropna()
    # Mark the UDF nondeterministic so the optimiser doesn't parse every page again to check for an empty result.
    page_votes = valid_pages.select(
        "host", compute_path_votes.asNondeterministic()("html").alias("ballot")
    )
    grouped = page_votes.select("host", F.inline_outer("ballot")).groupBy(
        "host", "path"
    )
    vote_counts = grouped.agg(
        F.count_if("chosen").alias("votes"), F.count("*").alias("offers")
    )
    consensus = vote_counts.filter(
        (F.col("votes") >= min_votes) & (2 * F.col("votes") > F.col("offers"))
    )
    ranked = top_k_per_group(
        consensus,
        ["host"],
        PATHS_PER_HOST,
        [F.col("path").startswith("~"), F.desc("votes"), "path"],
    )
    sorted_paths = F.sort_array(F.collect_list(F.struct("place", "path")))["path"]
    return ranked.groupBy("host").agg(
        sorted_paths.alias("paths"), F.sum("votes").alias("votes")
    )


def extract_articles(
    pages: DataFrame, winners: DataFrame | None = None, name: str = "article"
) -> DataFrame:
    """Add a struct of the main `text`, its container's `path` and `by_consensus` to `pages` (url, html, ...).

    The text excludes menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments.
    Character references are decoded, whitespace is collapsed to single spaces, and blocks are separated by a blank line.

    `winners` defaults to `find_consensus_paths(pages)`. A page that matches none of its host's paths, or whose URL is
    null or has no host, falls back to its own best container, with ties going to the last one. Null, empty or
    boilerplate-only HTML yields an empty text. Each page is parsed in full, in linear time and memory. Every input row,
    including duplicates, produces one output row and one vote, and an empty input produces no rows. The struct is
    written to the column `name`, replacing it if it exists; all other columns are unchanged.
    """
    arrow_type = pa.struct(
        {"text": pa.string(), "path": pa.string(), "by_consensus": pa.bool_()}
    )

    @F.arrow_udf(_ARTICLE_SCHEMA)
    def parse_articles(html: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            [
                _Page(page.as_py()).article(host_paths or ())
                for page, host_paths in zip(html, paths.to_pylist())
            ],
            arrow_type,
        )

    winners = materialize(find_consensus_paths(pages)) if winners is None else winners
    # Give pages without a host a salted join key that never matches, to avoid skewing them into one task.
    join_key = F.coalesce(
        extract_host(F.col("url")), F.concat(F.lit("/"), F.xxhash64("url", "html"))
    )
    keyed = pages.select(join_key.alias("host"), F.struct("*").alias("page"))
    joined = join_skewed_lookup(keyed, winners, ["host"], "votes", "left")
    extracted = joined.select(
        "page", parse_articles.asNondeterministic()("page.html", "paths").alias("found")
    )
    return extracted.select(
        F.col("page").withField(name, F.col("found")).alias("page")
    ).select("page.*")
