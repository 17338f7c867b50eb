"""Extract URL aliases from canonical links and meta refresh redirects."""

from __future__ import annotations

import re
from contextlib import suppress
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.runtime import register_pickle_by_value

# Comments and scripts are matched too, with an empty capture group, so that tags inside them are skipped.
_HEAD_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|((?:link|meta|base)\s(?:[^>"']++|"[^"]*+"|'[^']*+')*+))"""
)
_ALIAS_TAG = r"(?i)canonical|refresh"
_ATTRIBUTE = re.compile(r"""(?<![\w-])([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*))""")
_CHARACTER_REFERENCE = re.compile(r"&#?\w{1,32};")
_REFRESH_TARGET = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)""", re.IGNORECASE
)


def extract_url_aliases(pages: DataFrame) -> DataFrame:
    """Return ``url`` and the absolute ``target`` for each canonical link and meta refresh in ``html``.

    Spark extracts the relevant tags, and only those are sent to Python to be resolved. Null URLs,
    null pages and invalid target URLs produce no rows.
    """
    register_pickle_by_value()
    tags = F.regexp_extract_all("html", F.lit(_HEAD_TAG), 1)
    relevant_tags = F.filter(
        tags, lambda tag: tag.rlike(_ALIAS_TAG) | tag.ilike("base%")
    )
    targets = F.arrow_udf(_resolve_batch, "array<string>")("url", relevant_tags)
    # A plain explode would make Spark check for an empty array first, evaluating the UDF twice.
    return pages.select("url", F.explode_outer(targets).alias("target")).dropna()


def _resolve_batch(urls: pa.Array, tag_lists: pa.Array) -> pa.Array:
    pages = zip(urls.to_pylist(), tag_lists.to_pylist())
    targets = [
        _resolve_alias_targets(url, tags) if url and tags else [] for url, tags in pages
    ]
    return pa.array(targets, pa.list_(pa.string()))


def _resolve_alias_targets(url: str, tags: list[str]) -> list[str]:
    base_href, hrefs = "", []
    for tag in tags:
        attributes = {
            name.lower(): _decode_character_references("".join(value))
            for name, *value in _ATTRIBUTE.findall(tag)
        }
        match tag[:4].lower():
            case "base":
                base_href = base_href or attributes.get("href", "")
            case "link" if "canonical" in attributes.get("rel", "").lower().split():
                hrefs.append(attributes.get("href", ""))
            case "meta" if attributes.get("http-equiv", "").lower() == "refresh":
                if redirect := _REFRESH_TARGET.match(attributes.get("content", "")):
                    hrefs.append(redirect[1].strip())
    targets = []
    for href in filter(None, hrefs):
        with suppress(ValueError):
            targets.append(urljoin(urljoin(url, base_href), href))
    return targets


def _decode_character_references(value: str) -> str:
    """Decode only references that end in a semicolon, so that ``?a=1&copy=2`` is left unchanged."""
    return _CHARACTER_REFERENCE.sub(lambda match: unescape(match[0]), value).strip()
