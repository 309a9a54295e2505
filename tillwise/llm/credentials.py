"""Leaked credential detection using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong rules indicate a leak
on their own. Weak rules match common text, such as user names, URLs or random-looking strings, so their
matches are reported only when a complementary part occurs nearby in the same scope.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.documents import select_identity_and_text, join_results


class CredentialRule(NamedTuple):
    """A detection rule that selects the leftmost non-overlapping matches of `pattern` that also match `check`."""

    kind: str
    role: str
    pattern: str
    check: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

STRONG_RULES = (
    CredentialRule(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        rf"^[A-Za-z_]+{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{6}}",
    ),
    CredentialRule("access", "identifier", r"AKIA[A-Z0-9]{16,}"),
    CredentialRule("hex", "secret", r"[0-9a-f]{24,}"),
)
WEAK_RULES = (
    CredentialRule(
        "opaque",
        "secret",
        r"(?<![\w+/-])[\w+/-]{20,}+={0,2}",
        r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    CredentialRule(
        "passcode",
        "secret",
        rf"""(?<![A-Za-z])(?i:pwd|pin|pass(?:word|phrase|code)?){_ASSIGNMENT_PATTERN}[^\s"';]{{4,}}""",
    ),
    CredentialRule("userinfo", "secret", r"(?<=://)[^\s:@/]++:[^\s@/]++(?=@)"),
    CredentialRule("session_key", "identifier", r"\bASIA[A-Z0-9]{16}\b"),
    CredentialRule(
        "login",
        "identifier",
        rf"(?<![A-Za-z])(?i:user|uid|login|(?:user|client|account|app)_?(?:name|s?id)){_ASSIGNMENT_PATTERN}[\w@.-]{{2,}}",
    ),
    CredentialRule(
        "url",
        "endpoint",
        r"""\b[A-Za-z][A-Za-z0-9+]{1,15}://(?![^\s/@]*+@)[^\s"'<>]++""",
    ),
    CredentialRule(
        "host",
        "endpoint",
        rf"(?<![A-Za-z])(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]{{3,}}+(?!://)"
        r"|(?<![\w.-])[\w-]++\.[\w.-]++:[0-9]{2,5}\b|(?<=@)[\w.-]++(?=[:/])",
    ),
)
# A blank line, a `[section]` header or a `---` separator ends a scope.
SCOPE_BREAK_RULE = CredentialRule(
    "break", "break", r"\n[\x20\t\r]*+(?:\n\s*+|\[[^\]\n]++\]|---)"
)
RULES = (*STRONG_RULES, *WEAK_RULES, SCOPE_BREAK_RULE)

MAX_LINK_DISTANCE = 200


def find_credentials(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Add a `credentials` array with each match's `kind`, `start`, `end`, `role` and `partner`, sorted by start.

    Positions are zero-based code point offsets, and `end` is exclusive. A secret complements an identifier or
    an endpoint. `partner` is the start offset of the nearest non-overlapping complementary match in the same
    scope, at most `reach` characters away. Weak rule matches are reported only if they have a partner.

    Null or empty text yields an empty array, and long text is never truncated. All rows are preserved, including
    those with null or duplicate keys, and each gets the matches from its own text. Ties between partners go to
    the earlier one. Empty input yields empty output, and an existing `credentials` column is overwritten.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")
    candidates = _link_candidates(
        _find_candidates(select_identity_and_text(docs, key, text)), reach
    )
    findings = candidates.filter(
        (F.col("shape") < len(STRONG_RULES)) | F.col("partner").isNotNull()
    )

    def format_finding(finding: Column) -> Column:
        kind, role = (
            _get_rule_attribute(finding["shape"], name).alias(name)
            for name in ("kind", "role")
        )
        start, end, partner = (
            finding[name].alias(name) for name in ("start", "end", "partner")
        )
        return F.struct(kind, start, end, role, partner)

    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "shape", "end", "partner"))
    )
    results = findings.groupBy("doc").agg(
        F.transform(sorted_findings, format_finding).alias("credentials")
    )
    return join_results(docs, results, key, text).withColumn(
        "credentials", F.coalesce("credentials", F.array())
    )


def _get_rule_attribute(rule_index: Column, name: str) -> Column:
    return F.lit([getattr(rule, name) for rule in RULES])[rule_index]


def _matches(rule_index: int, rule: CredentialRule) -> Column:
    """Return the lengths of each match and its preceding gap, since Spark has no function to list match offsets."""
    return F.zip_with(
        F.regexp_extract_all("text", F.lit(rule.pattern), 0),
        F.split("text", rule.pattern),
        lambda match, gap: F.struct(
            F.lit(rule_index).alias("shape"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            match.rlike(rule.check).alias("valid"),
        ),
    )


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate match, with its offsets and scope index."""
    # Every finding requires a strong match or a secret, so prefilter on those to scan clean text only once.
    prefilter_rules = [
        *STRONG_RULES,
        *(rule for rule in WEAK_RULES if rule.role == "secret"),
    ]
    candidate_docs = docs.filter(
        F.col("text").rlike("|".join(rule.pattern for rule in prefilter_rules))
    )
    match_array = F.concat(
        *(_matches(rule_index, rule) for rule_index, rule in enumerate(RULES))
    )
    matches = candidate_docs.select("doc", F.posexplode(match_array)).select(
        "doc", "pos", "col.*"
    )
    matches = matches.filter(F.col("length").isNotNull()).distinct().repartition("doc")

    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("doc", "shape").orderBy("pos")
    )
    spans = (
        matches.withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("length"))
        .filter("valid")
    )
    is_break = F.col("shape") == RULES.index(SCOPE_BREAK_RULE)
    scope = F.count_if(is_break).over(Window.partitionBy("doc").orderBy("start"))
    return spans.select("doc", "shape", "start", "end", scope.alias("scope")).filter(
        ~is_break
    )


def _link_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Add the `partner` column using an interval join.

    Candidates are joined on bins of `reach` characters. The number of candidates per bin is bounded, so the
    cost stays linear in text length even for a document that is one long list of keys.
    """

    def explode_bins(*positions: Column) -> Column:
        return F.explode(
            F.array_distinct(
                F.array(*(F.floor(position / reach) for position in positions))
            )
        )

    start, end = F.col("start"), F.col("end")
    is_secret = _get_rule_attribute(F.col("shape"), "role") == "secret"
    binned_candidates = candidates.select(
        "*", is_secret.alias("side"), explode_bins(start, end).alias("bin")
    )
    binned_partners = candidates.select(
        "doc",
        "scope",
        (~is_secret).alias("side"),
        explode_bins(start - reach, start, end, end + reach).alias("bin"),
        start.alias("other_start"),
        end.alias("other_end"),
    )
    distance = F.greatest(F.col("other_start") - end, start - F.col("other_end"))
    nearest = F.min(
        F.when(distance.between(0, reach), F.struct(distance, "other_start"))
    )
    joined = binned_candidates.join(
        binned_partners, ["doc", "scope", "side", "bin"], "left"
    )
    return joined.groupBy("doc", "shape", "start", "end").agg(
        nearest["other_start"].alias("partner")
    )
