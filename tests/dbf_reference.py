"""A plain-Python dBASE III reader used only to check the Spark decoder."""

import datetime as dt
import re
import struct

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def layout(content: bytes):
    if len(content) < 32:
        return None
    count, hlen, rlen = struct.unpack("<IHH", content[4:12])
    fields, k = [], 0
    while True:
        pos = 32 + 32 * k
        if pos >= len(content):
            return None
        if content[pos] == 0x0D:
            break
        block = content[pos:pos + 32]
        if len(block) < 18:
            return None
        name = block[:11].split(b"\0")[0].decode("cp850")
        fields.append((k + 1, name, chr(block[11]), block[16], block[17]))
        k += 1
    if not fields:
        return None
    return count, hlen, rlen, fields


def value(ftype, raw: bytes):
    text = raw.decode("cp850")
    if ftype in "NF":
        s = text.replace(" ", "")
        return s if NUMBER.fullmatch(s) else None
    if ftype == "D":
        s = text.replace(" ", "")
        if not re.fullmatch(r"[0-9]{8}", s):
            return None
        try:
            return dt.date(int(s[:4]), int(s[4:6]), int(s[6:])).isoformat()
        except ValueError:
            return None
    if ftype == "L":
        return "true" if text in ("T", "t", "Y", "y") else "false" if text in ("F", "f", "N", "n") else None
    if ftype == "M":
        s = text.replace(" ", "")
        return s or None
    s = text.rstrip(" ")
    return s or None


def complete(content: bytes, count, hlen, rlen):
    end = len(content) - (1 if content and content[-1] == 0x1A else 0)
    if rlen <= 0 or end - hlen <= 0:
        return 0
    return min(count, (end - hlen) // rlen)


def records(content: bytes):
    """(rec_no, [(field, type, value)]) for live records."""
    lay = layout(content)
    if lay is None:
        return []
    count, hlen, rlen, fields = lay
    out = []
    for i in range(complete(content, count, hlen, rlen)):
        rec = content[hlen + i * rlen: hlen + (i + 1) * rlen]
        if rec[:1] == b"*":
            continue
        pos, vals = 1, []
        for _no, name, ftype, width, _dec in fields:
            vals.append((name, ftype, value(ftype, rec[pos:pos + width])))
            pos += width
        out.append((i + 1, vals))
    return out


def health(content: bytes, size: int):
    if size == 0:
        return "empty_file", None, None, None
    lay = layout(content)
    if lay is None:
        return "bad_header", None, None, None
    count, hlen, rlen, _ = lay
    n = complete(content, count, hlen, rlen)
    deleted = sum(1 for i in range(n) if content[hlen + i * rlen: hlen + i * rlen + 1] == b"*")
    status = "truncated" if hlen + count * rlen > size else "ok"
    return status, count, n, deleted


def csv_field(v):
    if v is None:
        return ""
    if any(ch in v for ch in ';"\r\n'):
        return '"' + v.replace('"', '""') + '"'
    return v


def csv_text(content: bytes):
    lay = layout(content)
    lines = [";".join(f[1] for f in lay[3])]
    for _rec_no, vals in records(content):
        cells = []
        for _name, ftype, v in vals:
            if ftype == "D" and v is not None:
                v = v.replace("-", "/")
            if ftype == "L" and v is not None:
                v = "T" if v == "true" else "F"
            cells.append(csv_field(v))
        lines.append(";".join(cells))
    return lines
