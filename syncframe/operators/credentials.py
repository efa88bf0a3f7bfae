"""Finding credentials inside text: in JSON, headers, query strings and settings that a text quotes, and by shape.

Text is read from the outside in.  JSON values inside it are parsed and handed back as records; in what remains,
a value is taken out if it is assigned to a secret name or if it looks like a credential by itself.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from urllib.parse import quote, unquote

REDACTED = "[REDACTED]"
# What credentials and official numbers are called; names are compared word by word and without spaces.
SECRET_NAMES = {
    "password", "passwd", "passphrase", "passcode", "pwd", "secret", "token", "jwt", "bearer", "credential", "credentials", "auth", "authorization",
    "cookie", "session", "signature", "pin", "cvc", "cvv", "ssn",
}
SECRET_COMPOUNDS = (
    "password", "passwd", "secret", "token", "apikey", "privatekey", "accesskey", "encryptionkey", "sessionid", "socialsecurity", "cardnumber", "accountnumber",
    "routingnumber",
)
# Credentials known by their public format, wherever they stand.
SHAPES = [
    # private keys in PEM armour, also when they are cut off
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:.*?-----END [A-Z ]*PRIVATE KEY-----|.*)",
    # signed web tokens: base64url of two JSON objects and a signature
    r"(?<![\w-])eyJ[\w-]+\.eyJ[\w-]+(?:\.[\w-]*)?",
    # cloud access key ids
    r"(?<![A-Za-z0-9])A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])",
    # tokens that begin with their issuer's mark: code hosts, payment, chat, mail, maps and package services
    r"(?<![A-Za-z0-9])(?:gh[oprsu]_|github_pat_|glpat-|[prs]k_(?:live|test)_|whsec_|xox[abeoprs]-|xapp-|SG\.|AIza|npm_|pypi-)[\w.-]{10,}",
    # HTTP credentials after their scheme
    r"(?<!\w)(?i:bearer|basic) +(?=[^\s,;\"']*[\d=._-])[\w.~+/=-]{8,}",
]
_SHAPE = re.compile("|".join(SHAPES), re.DOTALL)
# Long keys without separators; they hold digits and letters, and no path is one.
_KEY = re.compile(r"(?<![\w/+.-])(?:[A-Za-z0-9]{32,}|[A-Za-z0-9+/]{40,}={0,2})(?![\w/+-])")
_COOKIES = re.compile(r"(?i)(?<![\w-])((?:set-)?cookie2?\s*:\s*)[^\r\n]+")
_USERINFO = re.compile(r"(?<=://)([^\s/:@?#]*):([^\s/@?#]+)(?=@)")
# A name, the sign that assigns and a value, which may be quoted, also inside a quoted text.
_ASSIGNED = re.compile(
    r"""(?P<name>[A-Za-z][\w.-]*)(?P<sign>\\*["']?\s*(?:=|:)\s*)"""
    r"""(?P<value>\\*"(?:[^"\\]|\\(?!"))*\\*"|\\*'[^']*'|(?:(?i:bearer|basic|token|digest)\s+)?[^\s&;,"'<>(){}]+)"""
)
# Nothing else can hold a credential, so most texts are not searched any further.
_HINT = re.compile(r"[=:{]|[\w+/-]{16}|-----BEGIN|(?i:bearer|basic) ")
_ASSIGNS_NEXT = re.compile(r"""([A-Za-z][\w.-]*)\\*["']?\s*[=:]\s*$""")
_JSON_START = re.compile(r"[{\[]\s*[\"{\[\]}]")


def is_secret_name(name: str) -> bool:
    """Whether a field's name says that its value is secret, in camel case or any separated spelling."""
    parts = [w.lower() for w in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)]
    joined = "".join(parts)
    return not SECRET_NAMES.isdisjoint(parts) or any(x in joined for x in SECRET_COMPOUNDS)


def redact_credentials(text: str, redact_value: Callable[[object], object]) -> str:
    """The text without credentials; `redact_value` does the same for JSON values that are found in it."""
    if not _HINT.search(text):
        return text
    out, at = [], 0
    decoder = json.JSONDecoder()
    start = _JSON_START.search(text)
    while start:
        try:
            value, end = decoder.raw_decode(text, start.start())
        except (ValueError, RecursionError):
            end = start.start() + 1
        else:
            before = text[at : start.start()]
            owner = _ASSIGNS_NEXT.search(before)
            clean = REDACTED if owner and is_secret_name(owner[1]) else redact_value(value)
            out.append(_plain(before))
            out.append(text[start.start() : end] if clean == value else clean if clean is REDACTED else json.dumps(clean, ensure_ascii=False, separators=(",", ":")))
            at = end
        start = _JSON_START.search(text, end)
    return "".join([*out, _plain(text[at:])])


def _plain(text: str) -> str:
    """Text outside of JSON values."""
    text = _COOKIES.sub(rf"\1{REDACTED}", text)
    text = _SHAPE.sub(REDACTED, text)
    text = _USERINFO.sub(rf"\1:{REDACTED}", text)
    text = _ASSIGNED.sub(_assignment, text)
    return _KEY.sub(lambda m: REDACTED if re.search(r"\d", m[0]) and m[0].count("/") < 4 else m[0], text)


def _assignment(found: re.Match) -> str:
    name, sign, value = found["name"], found["sign"], found["value"]
    if not is_secret_name(name):
        if "%" in value:  # an address or a query, quoted inside another
            inner = unquote(value)
            clean = _plain(inner)
            return found[0] if clean == inner else f"{name}{sign}{quote(clean, safe='[]')}"
        return f"{name}{sign}{_ASSIGNED.sub(_assignment, value)}" if "=" in value or ":" in value else found[0]
    # In prose, a colon after such a name may begin an explanation: "password: must be changed".
    if ":" in sign and value.isalpha() and value.islower() and re.match(r"\s+[a-z]", found.string[found.end() :]):
        return found[0]
    mark = re.match(r"""\\*["']""", value)
    return f"{name}{sign}{mark[0]}{REDACTED}{mark[0]}" if mark else f"{name}{sign}{REDACTED}"
