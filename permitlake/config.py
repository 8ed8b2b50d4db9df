"""Per-deployment configuration (`Policy`) and per-run metadata (`RunContext`)."""

import json
import uuid
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime


@dataclass(frozen=True)
class Policy:
    """Category values and thresholds for the compliance rules. Values are matched against cleaned text."""

    # Source values for class types, exam types, exam results and licence statuses.
    theory_marker: str = "teoric"
    practice_types: tuple[str, ...] = ("practica", "práctica")
    medical_exam: str = "medico"
    psychological_exam: str = "psicologico"
    coordination_exam: str = "coordinacion"
    pass_results: tuple[str, ...] = ("aprobado", "aprobada")
    active_statuses: tuple[str, ...] = ("activa",)

    # Fraud thresholds: minimum training duration and maximum classes per instructor per day.
    min_span_days: int = 3
    max_daily_classes: int = 10

    # Whether matching ignores accents, so 'teórica' and 'médico' match 'teorica' and 'medico'.
    fold_accents: bool = False
    # Whether short training is flagged only when it includes both theory and practice.
    fast_training_needs_completion: bool = False
    # Whether a correction that reverses an exam result raises an alert.
    flag_conflicting_results: bool = True

    @property
    def required_exams(self) -> tuple[str, str, str]:
        return (self.medical_exam, self.psychological_exam, self.coordination_exam)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Policy":
        """Return the default policy with JSON overrides applied. Raises TypeError for unknown keys or wrong types."""
        settings = {
            name: tuple(v) if isinstance(v, list) else v
            for name, v in json.loads(text).items()
        }
        defaults = asdict(cls())
        for name, value in settings.items():
            if name not in defaults:
                raise TypeError(f"'{name}' is not a policy setting")
            if type(value) is not type(defaults[name]):
                raise TypeError(
                    f"'{name}' needs a value like {json.dumps(defaults[name])}"
                )
        return cls(**settings)


DEFAULT_POLICY = Policy()


@dataclass(frozen=True)
class RunContext:
    """A run's as-of timestamp and the key used for its logs and checkpoints.

    No table depends on the wall clock, so output is deterministic for a given input and run time.
    Restarting with the same `run_key` resumes the run; a new key starts from scratch.
    """

    run_time: datetime
    run_key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone")

    @property
    def run_day(self) -> date:
        return self.run_time.astimezone(UTC).date()

    @property
    def run_id(self) -> str:
        return self.run_time.astimezone(UTC).strftime("%Y%m%d%H%M%S")
