"""Patterns and fixed word lists that define the log format.

The line and pair patterns are the logcat layout the parser accepts; they are
Java regular expressions evaluated inside Spark.
"""

import string

# logcat "threadtime" line: date, time, pid, tid, level letter, tag, message.
# \w is ASCII here, so tags with dots, hyphens or padding blanks do not match.
LINE_PATTERN = r"(\d{2}-\d{2})\s+(\d{2}:\d{2}:\d{2}\.\d{3})\s+(\d+)\s+(\d+)\s+(\w)\s+(\w+):\s+(.*)"

# Names of the seven groups of LINE_PATTERN, in group order.
LINE_FIELDS = ("date", "time", "pid", "tid", "level", "component", "content")

# Levels kept for classification and burst detection: Verbose, Debug, Info,
# Warning, Error. Fatal/Assert lines (F, A) are reported separately.
KEPT_LEVELS = ("V", "D", "I", "W", "E")

# Every logcat level letter, in the order reports list them.
ALL_LEVELS = ("V", "D", "I", "W", "E", "F", "A")

# Levels that count as errors in device summaries and spike alerts.
ERROR_LEVELS = ("E", "F", "A")

#: Levels of lines that a crash writes.
CRASH_LEVELS = ("F", "A")

# Unicode White_Space characters, spelled out so the class means the same in
# every regex dialect.
WHITESPACE_CHARS = (r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
WHITESPACE_CLASS = "[" + WHITESPACE_CHARS + "]"

# All other characters, without the comma, as ranges that begin with ASCII: a matcher
# tests the parts of a class in turn, so common characters pass at the first one.
_NOT_BLANK_OR_COMMA = (r"\x{2D}-\x{84}\x{21}-\x{2B}\x{00}-\x{08}\x{0E}-\x{1F}\x{86}-\x{9F}\x{A1}-\x{167F}"
                       r"\x{1681}-\x{1FFF}\x{200B}-\x{2027}\x{202A}-\x{202E}\x{2030}-\x{205E}\x{2060}-\x{2FFF}"
                       r"\x{3001}-\x{10FFFF}")
_NOT_BLANK = "[" + _NOT_BLANK_OR_COMMA + ",]"

# A word character: a letter or decimal digit of any script, or underscore. ASCII is
# listed one by one, which takes a single look-up; categories are slower.
_WORD_CHARS = string.ascii_letters + string.digits + r"_\p{L}\p{Nd}"
WORD_CLASS = "[" + _WORD_CHARS + "]"
NON_WORD_CLASS = "[^" + _WORD_CHARS + "]"

# A word of letters only, between white space or the ends of the text.
ALPHA_TOKEN_PATTERN = "(?<!" + _NOT_BLANK + ")[" + string.ascii_letters + r"\p{L}]++(?!" + _NOT_BLANK + ")"

# key=value or key: value; the value runs to the next blank or comma.
# Same matches as (\w+)\s*[:=]\s*([^\s,]+) with Unicode \w and \s, in linear
# time: a match can only start where a word starts (starting inside a word
# fails wherever starting at the word failed), and no quantifier ever needs
# to give characters back, so the scan never re-reads a long word.
PAIR_PATTERN = ("(?<!" + WORD_CLASS + ")(" + WORD_CLASS + "++)" + WHITESPACE_CLASS + "*+[:=]"
                + WHITESPACE_CLASS + "*+([" + _NOT_BLANK_OR_COMMA + "]++)")

# A number as the pair parser reads it: optional sign, ASCII digits with single
# underscores between them, optional fraction (or a fraction alone), optional
# exponent; or inf, infinity, nan in any case.
_DIGITS = r"[0-9](?:_?[0-9])*"
NUMBER_PATTERN = (r"^[+-]?(?:(?:" + _DIGITS + r"(?:\.(?:" + _DIGITS + r")?)?|\." + _DIGITS
                  + r")(?:[eE][+-]?" + _DIGITS + r")?|(?i:inf|infinity|nan))$")

# Stop words removed when no list is supplied: thirteen English function words.
DEFAULT_STOP_WORDS = ("a", "an", "the", "and", "or", "but", "if", "to", "of", "in", "on", "for", "with")

# The banner logcat writes when a buffer starts.
BANNER_PREFIX = "--------- beginning of"

# A Java exception header: a dotted class name whose last part ends in
# Exception or Error, then a colon.
EXCEPTION_PATTERN = r"^((?:[A-Za-z_$][A-Za-z0-9_$]*\.)+[A-Za-z_$][A-Za-z0-9_$]*(?:Exception|Error)):"

# A stack frame continuation line: a tab, then "at ".
FRAME_PREFIX = "\tat "
