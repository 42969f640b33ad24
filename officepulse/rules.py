"""A deployment's business rules: aliases, exclusions, overrides and the survey answer mapping."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collate

from officepulse.functions.time_layouts import EXPORT_TIME_LAYOUTS

# Rules are inlined as literals in query plans, so a table exceeding this row limit is rejected.
MAX_RULES_SETTING = "spark.officepulse.maxRules"
DEFAULT_MAX_RULES = "10000"

# Collation per matching mode for case system strings. "loose" ignores case and trailing spaces.
COLLATIONS = {"exact": None, "loose": "UTF8_LCASE_RTRIM"}


@dataclass(frozen=True)
class Conventions:
    """String values with a fixed meaning in the source systems and reports.

    Attributes:
        email_list_title: the title that identifies email task lists.
        placeholder_code: the code that the case system assigns to a location without one.
        default_group: the fallback group for an office with no history or override.
        matching: the matching mode for task statuses and list titles, one of :data:`COLLATIONS`.
    """

    email_list_title: str = "National - Email task list"
    placeholder_code: str = "0"
    default_group: str = "Unassigned"
    matching: str = "exact"

    def __post_init__(self) -> None:
        if self.matching not in COLLATIONS:
            raise ValueError(
                f"matching is {' or '.join(COLLATIONS)}, not {self.matching!r}"
            )

    def for_matching(self, column: str) -> Column:
        """Apply the collation to a status or title. Only exact matching allows filter pushdown."""
        collation = COLLATIONS[self.matching]
        return collate(column, collation) if collation else col(column)

    def is_email_list(self) -> Column:
        """Return whether a task list's ``title`` identifies it as an email list."""
        return self.for_matching("title") == self.email_list_title


@dataclass(frozen=True)
class ReportRules:
    """Deployment-specific settings. All string comparisons are exact.

    Attributes:
        phone_aliases: maps an office's unsplit code value to the code the phone system uses.
        excluded_lines: answering lines whose calls are excluded from reports.
        email_names: maps a subsidiary's code value to its location name in the case system.
        group_overrides: maps a code value to its group on days that the history does not cover.
        null_tokens: strings treated as null in files and survey answers.
        answer_fields: maps each survey question to its cleaned field, in merge order.
        time_layouts: the timestamp formats accepted in export files, in the order they are tried.
        export_anchor: if set, an export's header is the first record containing this cell value,
            regardless of how many lines precede it.
    """

    phone_aliases: Mapping[str, str | None] = field(default_factory=dict)
    excluded_lines: tuple[str, ...] = ()
    email_names: Mapping[str, str | None] = field(default_factory=dict)
    group_overrides: Mapping[str, str | None] = field(default_factory=dict)
    null_tokens: tuple[str, ...] = ()
    answer_fields: Mapping[str, str | None] = field(default_factory=dict)
    time_layouts: tuple[str, ...] = EXPORT_TIME_LAYOUTS
    export_anchor: str | None = None

    @classmethod
    def from_table(cls, report_rules: DataFrame) -> ReportRules:
        """Load the rules table. For duplicate rules, the lowest ``rule_id`` takes precedence."""
        max_rules = int(
            report_rules.sparkSession.conf.get(MAX_RULES_SETTING, DEFAULT_MAX_RULES)
        )
        rows = report_rules.orderBy("rule_id").limit(max_rules + 1).collect()
        if len(rows) > max_rules:
            raise ValueError(
                f"report_rules has more than {max_rules} rows; see {MAX_RULES_SETTING}"
            )
        rules_by_kind: dict[str, dict[str, str | None]] = defaultdict(dict)
        for row in rows:
            rules_by_kind[row.kind].setdefault(row.match_text, row.result_text)
        return cls(
            phone_aliases=rules_by_kind["phone_alias"],
            excluded_lines=tuple(rules_by_kind["excluded_line"]),
            email_names=rules_by_kind["email_name"],
            group_overrides=rules_by_kind["group_override"],
            null_tokens=tuple(rules_by_kind["null_token"]),
            answer_fields=rules_by_kind["answer"],
            time_layouts=tuple(rules_by_kind["time_layout"]) or EXPORT_TIME_LAYOUTS,
            export_anchor=next(iter(rules_by_kind["export_anchor"]), None),
        )

    def questions_for(self, answer_field: str) -> list[str]:
        """Return the questions mapped to a cleaned field, in the order their answers are merged."""
        return [
            question
            for question, target in self.answer_fields.items()
            if target == answer_field
        ]
