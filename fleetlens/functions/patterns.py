"""Regular expressions of the domain rules, stated once.

These patterns must match the vendor's text exactly as the original rules did,
so they are kept verbatim here. Matching is unanchored (find the leftmost
match), case-sensitive, and ``\\w``/``\\s``/``\\d`` are ASCII classes. Each
pattern takes group 1; no match gives NULL. The ``(?d)`` flag used by
``extract_group`` makes ``.`` stop only at LF, as in Python and RE2.
"""

# Device operating-system text: build, name before the build, short release token.
OS_BUILD = r".*\s(\d+\.\d+\.\d+)"
OS_NAME = r"(.*)\s\d+\.\d+\.\d+"
OS_RELEASE = r"^(?:\w{5,}\s)+([\dA-Z.]{1,4}\s?(?:R2)?)"

# Hostname prefixes of cloud workspace machines.
CLOUD_HOST = r"^(EC2AMAZ|WSAMZN|IP-)\b"

# Installer result text of a patch activity.
HRESULT = r"HResult\s+:\s(0x\w+)"
HRESULT_JOB = r"HResult\s+:\s(\d+x\w+)\n"
UPDATE_SOURCE = r"Update Source\s+:\s(\w+)"
MESSAGE_TEXT = r"Message Text\s+:\s([^\n]*)"

# Patch update title: short title and the last knowledge-base number.
PATCH_TITLE = r"([^'(]+)\s"
KB_ID = r".*\((KB\d+)\)"

# Lifecycle feed cycle and release label.
LABEL_MODEL = r"^(\S+)"
CYCLE_HALF = r"^(\d{2}[A-Z]\d)"
CYCLE_R2 = r"-(R2)"
CYCLE_HEAD = r"^(\w{4})"
SERVICE_PACK = r".*(SP\d+)"

# Release feed cycle read by the advisory: major, release name, edition.
ADVISORY_CYCLE = r"^(\d{2}),\sversion\s(\w{4})\s?([()EWLTSIoT]+)"

# Alert rules.
WORD_SOPHOS = r"\bSophos\b"
WORD_RMM = r"(?i)\brmm\b"
FIREWALL_PROFILE = r"^((private|public|domain) )+profile is disabled\z"
WEBREMOTE = r"(?i).+webremote.+"
QUOTED_WORDS = r"""["']([\w.\s\-,]+)["']"""
