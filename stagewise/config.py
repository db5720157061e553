"""Funnel vocabulary: department, stage labels, milestones and tag classes."""

from __future__ import annotations

from dataclasses import dataclass, field

# Stage labels of the funnel in order; position + 1 is the stage order.
# "{dept}" is replaced by the target department name. Any other label,
# including null, has order 10.
STAGE_LABELS = (
    "Sourced",
    "Applied",
    "Fazer Contato",
    "Mapea",
    "Av.Técnica",
    "Entrevista {dept}",
    "Proposta",
    "Aprovado/Contratado",
    "Disqualified",
)
OTHER_STAGE_ORDER = 10
HIRED_STAGE_ORDER = 8
DISQUALIFIED_STAGE_ORDER = 9

# Milestone flags and the upper-case stage-name prefix that sets each one.
MILESTONE_PREFIXES = (
    ("mapea", "MAPEA"),
    ("make_contact", "FAZER CONTATO"),
    ("interview", "ENTREVISTA"),
    ("proposal", "PROPOSTA"),
)

# Tag that marks a referred candidate.
REFERRAL_TAG = "referrals"

# Seniority classes, first match wins; tags compare exactly (case-sensitive),
# misspellings included as they occur in the recruiters' tagging.
SENIORITY_TAGS = (
    ("JR", ("jr", "junior", "jr1", "jr1_inicio", "jr2", "junior_2", "junior1", "junior2", "junor")),
    ("PL", ("plano", "pleno", "pleno_1", "pleno_2", "pleno1", "pleno2", "pl", "pl1", "pl2",
            "pl1_incio", "pl2_inicio")),
    ("SR", ("senior", "senior_1", "senior_2", "senior1", "senior2", "sr", "sr1", "sr1_inicio",
            "sr1_ressalvas", "sr2", "sr3")),
)

DEFAULT_DEPARTMENT = "ORBITA"
DEFAULT_CURSOR = "2020-01-01"
DEFAULT_BATCH_SIZE = 6000
DEFAULT_PAGE_LIMIT = 3000


@dataclass(frozen=True)
class FunnelConfig:
    """Parameters of one funnel; defaults describe the recruiting team's setup."""

    dept: str = DEFAULT_DEPARTMENT
    stage_labels: tuple = STAGE_LABELS
    milestones: tuple = MILESTONE_PREFIXES
    referral_tag: str = REFERRAL_TAG
    seniority: tuple = field(default=SENIORITY_TAGS)

    def stage_order_map(self) -> list[tuple[str, int]]:
        return [(lab.format(dept=self.dept), i + 1) for i, lab in enumerate(self.stage_labels)]
