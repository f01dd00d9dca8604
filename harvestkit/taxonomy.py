"""Constants of the catalog: extension sets, topic rules and placeholder names.

These values define what the catalog means, so they are stated here once, in
their natural order, and passed to the expressions as default arguments.
"""

from __future__ import annotations

# File extensions (lower case, dot included) of qualitative-analysis software
# project files: REFI-QDA, MAXQDA, QDA Miner, NVivo, NUD*IST, ATLAS.ti, f4analyse,
# QDA Miner Lite and Quirkos-style exports.
ANALYSIS_EXTENSIONS = (
    ".qdpx", ".mx24", ".mx", ".qda", ".nvp", ".nud",
    ".atlproj", ".f4p", ".refi", ".max", ".qde",
)

# Extensions of primary research data: documents, images, audio, video, tables.
PRIMARY_EXTENSIONS = (
    ".pdf", ".doc", ".docx", ".txt", ".rtf", ".odt",
    ".jpg", ".jpeg", ".png", ".mp3", ".mp4", ".wav",
    ".csv", ".xlsx", ".xls", ".tsv",
)

PROJECT_TYPES = ("QDA_PROJECT", "QD_PROJECT", "OTHER_PROJECT", "NOT_A_PROJECT")

# Ordered topic rules: (division code, search terms).  A term is a regular
# expression in which '.' stands for any one character except a line feed and
# '\.' for a literal dot.  The first two distinct codes of firing rules, in
# this order, are a record's primary and secondary industry division.
TOPIC_RULES = (
    ("72", ("qdpx", "mqda", r"refi.qda", r"atlas\.ti", "nvivo", "maxqda", r"qualitative.analys")),
    ("72", ("interview", "transcript", r"qualitative.data", r"grounded.theory", "thematic")),
    ("72", ("survey", "questionnaire", r"mixed.method", r"coding.frame")),
    ("85", ("education", "teaching", "learning", "pedagogy", "school", "university")),
    ("86", ("health", "clinical", "patient", "hospital", "nursing", "therapy", "medical")),
    ("88", (r"social.work", "welfare", r"community.care")),
    ("62", ("software", "programming", "algorithm", r"computer.science", r"data.science")),
    ("63", (r"information.service", r"digital.archive", r"open.data", "repository")),
    ("58", ("publish", "journal", r"open.access", r"scholarly.communication")),
    ("91", ("library", "archive", "museum", r"cultural.heritage", r"digital.humanities")),
    ("69", ("legal", "law", "court", "justice", "regulation", "policy")),
    ("64", ("finance", "bank", "investment", "insurance", "economic")),
    ("38", ("environment", "pollution", "climate", "ecology", "sustainability")),
    ("01", ("agriculture", "farming", "crop", "livestock", "rural")),
    ("41", ("construction", "building", "infrastructure", r"urban.planning")),
    ("59", ("media", "film", "video", "broadcast", "journalism")),
    ("93", ("sport", "recreation", "leisure", "tourism")),
    ("90", ("arts", "creative", "culture", "performance", "music")),
)

# Division given when no rule fires: research for (qualitative) data projects,
# office support for everything else.
FALLBACK_RESEARCH_CODE = "72"
FALLBACK_OTHER_CODE = "82"

# Words whose presence in a GitHub repository's text suggests a data file, in
# the order they are tried when a repository has no file listing.
GUESSED_FILE_EXTENSIONS = ("qdpx", "pdf", "docx", "txt", "csv")

# Phrases that mark a bot-check page instead of an API answer (lower case).
BOT_CHALLENGE_PHRASES = (
    "are you a robot",
    "not a robot",
    "making sure you're not a bot",
    "captcha",
    "altcha",
)

# Default license recorded when a source gives none.  It is a guess by the
# harvester, not evidence of a license.
DEFAULT_LICENSE = "CC-BY"
