"""HTML cleaning rule sets: loading, checking and the stock configuration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_KINDS = ("tags", "classes", "class_keywords", "attribute_prefixes", "attributes")

# Stock cleaning configuration.  Three entries are inert on purpose-built
# pages: 'body > a' is compared with element names, '.googleAd' keeps its dot
# and 'area-' is not 'aria-'; they are kept so results match the stock setup.
DEFAULT_TAGS = (
    "script", "style", "link", "nav", "button", "meta", "noscript", "iframe", "form", "input",
    "select", "textarea", "svg", "img", "footer", "aside", "source", "picture", "body > a",
)
DEFAULT_CLASSES = (".googleAd",)
DEFAULT_CLASS_KEYWORDS = ("share", "social", "banner", "^ad", "adv")
DEFAULT_ATTRIBUTE_PREFIXES = ("data-", "area-", "on", "item")
DEFAULT_ATTRIBUTES = (
    "style", "role", "tabindex", "contenteditable", "spellcheck", "draggable", "hidden",
    "translate", "autofocus", "autoplay", "controls", "loop", "muted", "playsinline", "preload",
    "src", "target", "rel", "type", "href", "width", "height", "size", "maxlength", "minlength",
    "border", "cellspacing", "cellpadding", "align", "valign", "bgcolor", "background",
    "bordercolor", "marginheight", "marginwidth", "leftmargin", "topmargin",
)


@dataclass(frozen=True)
class RuleSet:
    """What to strip from a page.

    tags: element names, compared ignoring case.
    classes: class tokens, compared lower-cased.
    class_keywords: '^x' prefix, 'x$' suffix, else substring, matched against
        lower-cased class tokens (keywords themselves are not lower-cased).
    attribute_prefixes: attribute-name prefixes, matched on lower-cased names.
    attributes: attribute names, compared ignoring case.
    """

    tags: tuple = ()
    classes: tuple = ()
    class_keywords: tuple = ()
    attribute_prefixes: tuple = ()
    attributes: tuple = ()

    def only(self, *kinds: str) -> "RuleSet":
        """The same rules restricted to the given kinds."""
        return RuleSet(**{k: (getattr(self, k) if k in kinds else ()) for k in RULE_KINDS})


DEFAULT_RULES = RuleSet(
    tags=DEFAULT_TAGS,
    classes=DEFAULT_CLASSES,
    class_keywords=DEFAULT_CLASS_KEYWORDS,
    attribute_prefixes=DEFAULT_ATTRIBUTE_PREFIXES,
    attributes=DEFAULT_ATTRIBUTES,
)


def rule_reason(kind: Column, pattern: Column) -> Column:
    """Why a rule is refused, or null when it can be used.

    'empty': the pattern is '' (or, for a class keyword, just '^' or just '$'),
    which would match every element.  'unknown_kind': the rule kind is not one we apply.
    """
    return (
        F.when(pattern == "", F.lit("empty"))
        .when((kind == "class_keywords") & pattern.isin("^", "$"), F.lit("empty"))
        .when(~kind.isin(*RULE_KINDS), F.lit("unknown_kind"))
    )


def validate_rules(rules: DataFrame) -> DataFrame:
    """Check every rule row: rule_id, rule_set, rule_kind, pattern, accepted, reason."""
    reason = rule_reason(F.col("rule_kind"), F.col("pattern"))
    return rules.select(
        "rule_id", "rule_set", "rule_kind", "pattern",
        reason.isNull().alias("accepted"), reason.alias("reason"),
    )


MAX_RULES = 10_000


def load_rule_set(rules: DataFrame, rule_set: str) -> RuleSet:
    """Collect the accepted rules of one named set, in position order.

    A rule set is configuration, not data: it is bounded (checked against
    MAX_RULES) and shipped to every task inside the cleaning function.
    """
    reason = rule_reason(F.col("rule_kind"), F.col("pattern"))
    rows = (
        rules.filter(F.col("rule_set") == rule_set)
        .filter(reason.isNull())
        .select("rule_kind", "position", "rule_id", "pattern")
        .limit(MAX_RULES + 1)
        .collect()
    )
    if len(rows) > MAX_RULES:
        raise ValueError(f"rule set {rule_set!r} has more than {MAX_RULES} rules")
    grouped = {k: [] for k in RULE_KINDS}
    for kind, _, _, pattern in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        grouped[kind].append(pattern)
    return RuleSet(**{k: tuple(v) for k, v in grouped.items()})
