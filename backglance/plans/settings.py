"""Feature job settings, loaded from a JSON config file, command-line options, or both."""

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from backglance.functions.aggregates import STANDARD
from backglance.plans.dictionary import Declarations, Dictionary
from backglance.plans.features import (
    FeaturePlan,
    PlanError,
    split_list,
    parse_window_length,
)
from backglance.plans.lookback import Days, Months

# Each setting's config key (also its long option), short option and help text.
SETTINGS = (
    (
        "static-features",
        "s",
        "attributes and their types, such as 'funds:int,plan:string'",
    ),
    (
        "force-categorical",
        "f",
        "attributes to treat as categorical whatever their type; 'null' for none",
    ),
    ("dynamic-features", "d", f"aggregates, out of {', '.join(STANDARD)}"),
    (
        "labels-path",
        "l",
        "pipe-delimited label files: entity, time and any further fields",
    ),
    ("eavt-path", "e", "pipe-delimited fact files: entity, attribute, value, time"),
    (
        "window",
        "w",
        "look-back lengths in months or, followed by d, in days, such as '1,6,30d'",
    ),
    (
        "null-replacement",
        "n",
        "what to write for a missing feature; 'null' to leave it missing",
    ),
    (
        "output-path",
        "o",
        "folder for the Parquet matrix; an earlier matrix in it is replaced",
    ),
)
KEYS = tuple(key for key, _, _ in SETTINGS)

# Optional config keys and their help text.
OPTIONAL_SETTINGS = {
    "legacy": "'true' to compute what models trained on text-ordered extremes and multiplied labels expect",
    "dictionary-path": "feature dictionary whose entries replace the features, aggregates and windows",
    "label-fields": "how many label fields to pass on at least, even if no line is that wide",
}


def _read_local(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


@dataclass(frozen=True)
class JobSettings:
    """Feature job settings. ``unusable`` maps each dictionary entry that declares no feature to the reason."""

    plan: FeaturePlan
    facts_path: str
    labels_path: str
    output_path: str
    null_replacement: str | None = None
    legacy: bool = False
    label_fields: int = 2
    unusable: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def resolve(
        cls,
        config_text: str | None,
        options: Mapping[str, str | None],
        basic_only: bool = False,
        read_file: Callable[[str], str] = _read_local,
    ) -> "JobSettings":
        """Merge and validate the settings. Non-empty options override values from the config file, if any.

        ``basic_only`` ignores the optional settings and rejects day-based windows. In legacy mode,
        ``force-categorical`` and ``null-replacement`` have no effect.
        """
        settings = dict.fromkeys([*KEYS, *OPTIONAL_SETTINGS], "")
        if config_text is not None:
            settings |= _read_config(
                config_text, () if basic_only else OPTIONAL_SETTINGS
            )
        settings |= {key: value for key, value in options.items() if value}
        for key in ("eavt-path", "labels-path", "output-path"):
            if not settings[key]:
                raise PlanError(f"{key} is missing")
        if settings["legacy"] not in ("", "true", "false"):
            raise PlanError("legacy is neither 'true' nor 'false'")
        if not re.fullmatch("[0-9]{0,4}", settings["label-fields"]):
            raise PlanError("label-fields is no number of fields")
        legacy = settings["legacy"] == "true"
        if legacy:
            settings |= {"force-categorical": "", "null-replacement": ""}
        if legacy and settings["dictionary-path"]:
            raise PlanError("legacy mode takes no dictionary")

        declarations = _load_declarations(settings, basic_only, read_file)
        paths = settings["eavt-path"], settings["labels-path"], settings["output-path"]
        replacement = _none_if_unset(settings["null-replacement"])
        label_fields = int(settings["label-fields"] or 2)
        return cls(
            declarations.plan,
            *paths,
            replacement,
            legacy,
            label_fields,
            declarations.unusable,
        )


def parse_saved_options(args: Sequence[str | None]) -> dict[str, str | None]:
    """Parse a saved job's ``--key, value, --key, value...`` arguments. A repeated option uses its last value."""
    option_to_key = {f"--{key}": key for key in KEYS}
    for option in args[::2]:
        if option not in option_to_key:
            raise PlanError(f"unknown option {option!r}")
    if len(args) % 2:
        raise PlanError(f"option {args[-1]!r} lacks its value")
    return {
        option_to_key[option]: value for option, value in zip(args[::2], args[1::2])
    }


def _load_declarations(
    settings: Mapping[str, str], basic_only: bool, read_file: Callable[[str], str]
) -> Declarations:
    if settings["dictionary-path"]:
        return Dictionary(
            re.split(r"\r?\n", read_file(settings["dictionary-path"]))
        ).all_features()
    windows = [
        (
            Days(parse_window_length(item[:-1]))
            if item.endswith("d") and not basic_only
            else Months(parse_window_length(item))
        )
        for item in split_list(settings["window"])
    ]
    force_categorical = _none_if_unset(settings["force-categorical"]) or ()
    plan = FeaturePlan.grid(
        settings["static-features"],
        settings["dynamic-features"],
        windows,
        force_categorical,
        STANDARD,
    )
    return Declarations(plan, {})


def _read_config(text: str, optional_keys: Iterable[str]) -> dict[str, str]:
    try:
        config = json.loads(text)
    except json.JSONDecodeError as error:
        raise PlanError(f"the config file is no valid JSON: {error}") from error
    if not isinstance(config, dict):
        raise PlanError("the config file is no JSON object")
    keys = [*KEYS, *(key for key in optional_keys if key in config)]
    invalid_keys = [key for key in keys if not isinstance(config.get(key), str)]
    if invalid_keys:
        raise PlanError(f"the config file has no string for {', '.join(invalid_keys)}")
    return {key: config[key] for key in keys}


def _none_if_unset(setting: str) -> str | None:
    return None if setting in ("", "null") else setting
