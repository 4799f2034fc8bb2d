"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

Pages from the same host are merged into one tree, where each node represents the same DOM branch across pages.
The tree is stored as one row per node, so no task ever holds an entire host. Each node has two importance scores:

- presentation: the entropy of its child layouts across pages;
- content: one minus the entropy of its text lines' distribution across pages.

Both are 0 for repeated template content and near 1 for page-specific content. Branches that score much lower
than a page's main branch are pruned, and link blocks get zero weight.

Markup serves as a prior. A common boilerplate name, such as ``share`` or ``notice``, counts as a fixed amount of
repeated text, which page-specific text can outweigh. Entropy cannot distinguish rotating ads, user comments or
sidebars from an article, so branches marked up as such get zero weight unless they contain the article.
"""

import math
import operator
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    xxhash64,
)

from factorloom.llm.batches import chunk_record_batches, sanitize_text
from factorloom.llm.dom import NO_HEADING, Page, parse
from factorloom.partitioning import disable_broadcast
from factorloom.sources.scratch import materialize, materialize_result

# HTML tags that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Keywords in classes, ids and roles that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs complementary contentinfo footer masthead menu modal"
    " nav navbar navigation pagination popup promo sidebar sponsor sponsored".split()
)
# Keywords that indicate user comments.
_COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())
# Boilerplate keywords that can also be article topics.
_AMBIGUOUS_NAMES = frozenset(
    "banner consent cookie cookies copyright newsletter notice related share social subscribe".split()
)
# Prior for an ambiguous keyword, in characters of repeated text.
_PRIOR_CHARACTERS = 80
# Keywords that identify a header as part of the article.
_ARTICLE_NAMES = frozenset("article entry post story".split())
_LANDMARK_TAGS = ("article", "main")
_DIGITS = re.compile(r"\d+")
_LETTERS = re.compile("[a-z]+")
_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_FEATURE_TYPE = pa.struct(
    {"node": pa.int64(), "feature": pa.int64(), "chars": pa.int64()}
)

Importances = Mapping[int, tuple[float, float]]


def extract_main_text(pages: DataFrame, min_importance: float = 0.75) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` (one line per block) and its length ``n_chars`` for each row.

    A branch is pruned if its importance is below ``min_importance`` times that of the page's main branch, the one
    with the most page-specific text (the first on ties). Null or empty pages yield empty text, long pages are not
    truncated, and empty input yields no rows. Pages without a host are scored independently. Ids may be null or
    duplicated, and articles are deduplicated within their host's tree. Other columns are ignored.
    """
    keyed_pages = _with_page_keys(pages)

    def compute_importances() -> DataFrame:
        page_features = materialize(_extract_page_features(keyed_pages))
        branches = (
            page_features.dropDuplicates(["page"])
            .selectExpr("page", "inline(features)")
            .filter("chars = 0")
        )
        scored_branches = disable_broadcast(branches).join(
            materialize(_aggregate_nodes(page_features)), "node"
        )
        return scored_branches.groupBy("page").agg(
            expr("collect_list(struct(node, presentation, content)) AS nodes")
        )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_record_batches(batches, "html"):
            texts = []
            for row in batch.select(["site", "html", "nodes"]).to_pylist():
                importances = {
                    node["node"]: (node["presentation"], node["content"])
                    for node in row["nodes"] or []
                }
                texts.append(
                    extract_page_text(
                        parse(row["html"]), row["site"], importances, min_importance
                    )
                )
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    scored = keyed_pages.join(
        disable_broadcast(materialize_result(pages.sparkSession, compute_importances)),
        "page",
        "left",
    )
    texts = scored.mapInArrow(extract, "page_id long, url string, text string")
    return texts.withColumn("n_chars", length("text").cast("long"))


def build_style_tree(pages: DataFrame) -> DataFrame:
    """Return nodes shared by multiple pages, with their ``pages`` count and ``presentation`` and ``content`` scores."""
    return _aggregate_nodes(_extract_page_features(_with_page_keys(pages)))


def extract_page_text(
    page: Page, site: int, importances: Importances, min_importance: float
) -> str:
    """Return a page's text with boilerplate removed, given the importance scores of its shared nodes."""
    branches = page.branches
    presentation, content = zip(
        *(importances.get(node, (0.0, 1.0)) for node in _compute_node_ids(page, site))
    )
    is_boilerplate, prior = _compute_priors(page, content)
    chars, non_link_chars, n_blocks, n_headings = (
        [0] * len(branches) for _ in range(4)
    )
    for block in page.blocks:
        if not is_boilerplate[block.branch]:
            chars[block.branch] += len(block.text)
            non_link_chars[block.branch] += (
                0 if block.is_link and block.level > 1 else len(block.text)
            )
            n_blocks[block.branch] += 1
            n_headings[block.branch] += (
                block.level < NO_HEADING and content[block.branch] >= min_importance
            )

    # A branch's importance is the content score of its subtree, boosted by its own presentation score.
    weight = [
        n_chars * importance for n_chars, importance in zip(non_link_chars, content)
    ]
    main = max(
        range(len(branches)),
        key=lambda i: (
            weight[i] - prior[i] if non_link_chars[i] else -math.inf,
            non_link_chars[i],
        ),
    )
    threshold = min_importance * weight[main] / max(chars[main], 1)
    totals = (
        _aggregate_subtrees(page, values)
        for values in (chars, weight, non_link_chars, n_blocks, n_headings)
    )
    chars, weight, non_link_chars, n_blocks, n_headings = totals
    main_path = _get_path_to_root(page, main)
    titles = (block.branch for block in page.blocks if block.level == 1)
    article = _find_article_branch(
        page,
        main_path,
        weight,
        next(
            (i for i in titles if not is_boilerplate[i] and content[i] >= threshold),
            None,
        ),
    )

    is_kept = [False] * len(branches)
    for idx, branch in enumerate(branches):
        boosted_weight = weight[idx] + presentation[idx] * (
            non_link_chars[idx] - weight[idx]
        )
        # Keep a standalone page-specific heading whenever its parent is kept, even if it is a link.
        is_heading = n_blocks[idx] == n_headings[idx] == 1 and not prior[idx]
        is_important = is_heading or boosted_weight >= threshold * (
            chars[idx] + prior[idx]
        )
        is_relevant = idx in main_path or (not is_boilerplate[idx] and is_important)
        is_kept[idx] = idx == article or (
            idx > 0 and is_kept[branch.parent] and is_relevant
        )
    return (
        "\n".join(block.text for block in page.blocks if is_kept[block.branch])
        if non_link_chars[0]
        else ""
    )


def _find_article_branch(
    page: Page, main_path: set[int], weight: list[float], title: int | None
) -> int:
    """Return the deepest branch on ``main_path`` that is a landmark or contains the title and much of the text.

    A branch with a sibling of the same tag and classes is treated as one of several sections.
    """
    sibling_counts = Counter(
        (branch.parent, branch.tag, branch.classes) for branch in page.branches
    )
    candidates = (
        main_path if title is None else main_path & _get_path_to_root(page, title)
    )
    has_article_tag = any(page.branches[idx].tag == "article" for idx in candidates)

    def is_full_article(idx: int) -> bool:
        branch = page.branches[idx]
        is_generic_container = (
            title is not None and not branch.classes and branch.tag != "section"
        )
        if (
            sibling_counts[branch.parent, branch.tag, branch.classes] > 1
            and not is_generic_container
        ):
            return False
        is_substantial = len(branch.style) > 1 and weight[idx] >= weight[0] / (
            2 if title is None else 4
        )
        return branch.tag in _LANDMARK_TAGS or (is_substantial and not has_article_tag)

    return max(filter(is_full_article, candidates), default=0)


def _compute_priors(
    page: Page, content: Sequence[float]
) -> tuple[list[bool], list[int]]:
    """Return each branch's markup-based boilerplate flag, which descendants inherit, and its prior."""
    branches = page.branches
    is_section = _flag_topic_sections(page)
    is_flagged = [False]
    in_article = [False]
    prior = [0]
    for idx, branch in enumerate(branches[1:], 1):
        names = () if is_section[idx] else branch.names
        in_article.append(in_article[branch.parent] or branch.tag in _LANDMARK_TAGS)
        prior.append(0 if _AMBIGUOUS_NAMES.isdisjoint(names) else _PRIOR_CHARACTERS)
        if branch.tag == "header" or "header" in names:
            is_flagged.append(not in_article[idx] and _ARTICLE_NAMES.isdisjoint(names))
        else:
            has_boilerplate_name = not (
                _BOILERPLATE_NAMES.isdisjoint(names)
                and _COMMENT_NAMES.isdisjoint(branch.names)
            )
            is_flagged.append(branch.tag in _BOILERPLATE_TAGS or has_boilerplate_name)
    wrappers = _find_article_wrappers(page, content, is_flagged)
    return (
        _propagate_to_descendants(
            page,
            [flagged and i not in wrappers for i, flagged in enumerate(is_flagged)],
        ),
        prior,
    )


def _flag_topic_sections(page: Page) -> list[bool]:
    """Flag branches that are named after their topic rather than their role.

    These start with a heading, have a non-boilerplate name, and are a ``section`` or repeat that name in the heading.
    """
    is_section = [False] * len(page.branches)
    visited = [False] * len(page.branches)
    for block in page.blocks:
        idx = block.branch
        while idx > 0 and not visited[idx]:
            branch, visited[idx] = page.branches[idx], True
            if (
                block.level < NO_HEADING
                and set(branch.names) - _BOILERPLATE_NAMES - _AMBIGUOUS_NAMES
            ):
                is_anchor = branch.tag == "section" and not branch.classes
                is_section[idx] = is_anchor or {
                    *_LETTERS.findall(block.text.lower()),
                    "section",
                } >= {*branch.names}
            idx = branch.parent
    return is_section


def _find_article_wrappers(
    page: Page, content: Sequence[float], is_flagged: list[bool]
) -> set[int]:
    """Find branches flagged as boilerplate that contain the article, such as a form wrapping the whole page.

    A wrapper contains the page's highest-ranking heading and over a quarter of its page-specific text.
    Without a title or ``main`` element, it must also have far more of that text than all unflagged branches combined.
    """
    branches = page.branches
    in_boilerplate = _propagate_to_descendants(page, is_flagged)
    weight = [0.0] * len(branches)
    level = [1 if branch.tag == "main" else NO_HEADING for branch in branches]
    for block in page.blocks:
        weight[block.branch] += (
            0
            if block.level == 1 or block.is_link
            else len(block.text) * content[block.branch]
        )
        level[block.branch] = min(
            level[block.branch],
            block.level if content[block.branch] > 0 else NO_HEADING,
        )
    unflagged = [idx for idx, flagged in enumerate(in_boilerplate) if not flagged]
    unflagged_level = min(level[i] for i in unflagged)
    unflagged_weight = sum(weight[i] for i in unflagged)
    weight, level = _aggregate_subtrees(page, weight), _aggregate_subtrees(
        page, level, min
    )

    def is_wrapper_candidate(idx: int) -> bool:
        branch = branches[idx]
        if branch.tag in ("aside", "footer", "header", "nav"):
            return False
        if level[idx] == 1:
            return branch.tag in _LANDMARK_TAGS or 4 * weight[idx] > weight[0]
        if not _COMMENT_NAMES.isdisjoint(branch.names) or 4 * weight[idx] <= weight[0]:
            return False
        is_dominant = weight[idx] > 4 * (
            unflagged_weight + (_PRIOR_CHARACTERS if level[idx] == NO_HEADING else 0)
        )
        return level[idx] <= unflagged_level and is_dominant

    candidates = [
        idx
        for idx, flagged in enumerate(is_flagged)
        if flagged and is_wrapper_candidate(idx)
    ]
    top_level = min((level[idx] for idx in candidates), default=NO_HEADING)
    return {idx for idx in candidates if level[idx] == top_level}


def _propagate_to_descendants(page: Page, flags: list[bool]) -> list[bool]:
    """Return whether each branch is flagged or has a flagged ancestor."""
    propagated = flags[:1]
    for branch, is_flagged in zip(page.branches[1:], flags[1:]):
        propagated.append(is_flagged or propagated[branch.parent])
    return propagated


def _aggregate_subtrees(
    page: Page, values: list[float], combine: Callable = operator.add
) -> list[float]:
    totals = list(values)
    for idx in range(len(totals) - 1, 0, -1):
        parent = page.branches[idx].parent
        totals[parent] = combine(totals[parent], totals[idx])
    return totals


def _get_path_to_root(page: Page, branch: int) -> set[int]:
    """Return the indices of a branch and all its ancestors."""
    path = set()
    while branch >= 0:
        path.add(branch)
        branch = page.branches[branch].parent
    return path


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _compute_node_ids(page: Page, site: int) -> list[int]:
    """Return each branch's node id: a hash of the site and the labels and sibling positions along its path."""
    node_ids, label_counts = [site], Counter()
    for branch in page.branches[1:]:
        label_counts[branch.parent, branch.label] += 1
        node_ids.append(
            _hash(
                f"{node_ids[branch.parent]} {branch.label} {label_counts[branch.parent, branch.label]}"
            )
        )
    return node_ids


def _with_page_keys(pages: DataFrame) -> DataFrame:
    html = sanitize_text("html")
    url = col("url").cast("string")
    host = nullif(lower(regexp_extract(url, _HOST, 1)), lit(""))
    site = xxhash64(coalesce(host, html))
    keys = site.alias("site"), xxhash64(site, html).alias("page")
    return pages.select(
        col("page_id").cast("long"), url.alias("url"), html.alias("html"), *keys
    )


def _extract_page_features(keyed_pages: DataFrame) -> DataFrame:
    """Return each page's non-boilerplate text hash and features: branch styles (with 0 chars) and text lines."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_record_batches(batches, "html"):
            article_hashes, features = [], []
            for site, html in zip(batch["site"].to_pylist(), batch["html"].to_pylist()):
                page = parse(html)
                nodes, (is_boilerplate, prior) = _compute_node_ids(
                    page, site
                ), _compute_priors(page, [1.0] * len(page.branches))
                styles = {
                    (node, _hash(" ".join(branch.style))): 0
                    for node, branch in zip(nodes, page.branches)
                }
                lines = {
                    (nodes[b.branch], ~_hash(_DIGITS.sub("0", b.text))): len(b.text)
                    for b in page.blocks
                }
                features.append(
                    [(*key, chars) for key, chars in (styles | lines).items()]
                )
                article_lines = (
                    b.text
                    for b in page.blocks
                    if not is_boilerplate[b.branch] and not prior[b.branch]
                )
                article_hashes.append(_hash("\n".join([str(site), *article_lines])))
            columns = {
                "page": batch["page"],
                "article": article_hashes,
                "features": pa.array(features, pa.list_(_FEATURE_TYPE)),
            }
            yield pa.record_batch(columns)

    schema = "page long, article long, features array<struct<node long, feature long, chars long>>"
    return keyed_pages.select("site", "page", "html").mapInArrow(
        extract_features, schema
    )


def _aggregate_nodes(page_features: DataFrame) -> DataFrame:
    """Aggregate page features into node scores. Entropies use the node's page count as the logarithm base."""
    articles = page_features.groupBy("article").agg(
        expr("min_by(features, page) AS features")
    )
    features = (
        articles.selectExpr("inline(features)")
        .groupBy("node", "feature")
        .agg(expr("count(*) AS holders"), expr("sum(chars) AS chars"))
    )
    nodes = features.groupBy("node").agg(
        expr("sum(holders) FILTER (WHERE chars = 0) AS pages"),
        expr("sum(holders * ln(holders)) FILTER (WHERE chars = 0) AS style_repeats"),
        expr(
            "coalesce(try_divide(sum(chars * ln(holders)), sum(chars)), 0) AS line_entropy"
        ),
    )
    return nodes.filter("pages > 1").selectExpr(
        "node",
        "pages",
        "round(1 - style_repeats / pages / ln(pages), 6) AS presentation",
        "round(1 - line_entropy / ln(pages), 6) AS content",
    )
