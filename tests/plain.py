"""Plain-Python definitions of the jobs, row by row, used as test oracles.

They follow the stated semantics with the standard library only (json,
urllib, unicodedata) and share no code with the Spark jobs.
"""

from __future__ import annotations

import json
import unicodedata
import urllib.parse


def fold(text: str, marks: bool = True) -> str:
    """Remove accents (decompose, drop combining marks), ß -> ss, ¿ -> ?, ¡ -> !."""
    out = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))
    out = out.replace("ß", "ss")
    if marks:
        out = out.replace("¿", "?").replace("¡", "!")
    return out


def url_gloss(href):
    if href is None:
        return None
    head = href.split("#", 1)[0]
    if "?" not in head:
        return ""
    for part in head.split("?", 1)[1].split("&"):
        if part.startswith("q=") and len(part) > 2:
            once = urllib.parse.unquote_plus(part[2:], errors="replace")
            twice = urllib.parse.unquote(once, errors="replace")
            return twice.replace("+", " ")
    return ""


def clean_line(rec: dict):
    """Clean record of one backup row, or ``None`` if it is set aside."""
    try:
        obj = json.loads(rec["line"])
    except ValueError:
        return None
    if not isinstance(obj, dict) or "video" not in obj:
        return None
    video = obj["video"]
    if isinstance(video, list):
        if len(video) != 1:
            return None
        video = video[0]
    text = obj["text"] if "text" in obj else obj.get("gloss")
    grammar = obj["type"] if "type" in obj else obj.get("grammar-categorie")
    return {"rec_id": rec["rec_id"], "categorie": rec["file_name"].split(".")[0],
            "href": obj.get("href"), "text": text, "grammar_categorie": grammar,
            "video": video, "written_at": rec["written_at"]}


def has_video(video) -> bool:
    return video is not None and video != "no-video"


def repair_grammar(value):
    if value is None:
        return None
    return fold(("Nombre" if value == "unknow" else value).lower(), marks=False)


def headword_trim(text: str) -> str:
    x = text.split("/")[0]
    x = x.split("(")[0]
    if "?" in x:
        x = x.split("?")[1]
    if "!" in x:
        x = x.split("!")[1]
    return x


def tokens(text: str) -> list[str]:
    return text.split(" ") + [text]


def file_label(i: int) -> str:
    return f"{i:05d}.mp4"
