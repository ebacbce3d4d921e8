"""Command-line options for each supported job parameter type."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import fields, replace
from inspect import Parameter
from typing import Any, NamedTuple

from riskloom.functions.pricing import LendingPolicy, LoanTerms
from riskloom.models.boosting import BoostingSettings
from riskloom.models.vectors import FitLimits
from riskloom.plans.training import TrainingSettings
from riskloom.streaming.runner import StreamSettings


class OptionGroup(NamedTuple):
    """Callbacks that register a parameter's CLI options and build its value from the parsed ones."""

    declare: Callable[[ArgumentParser, Parameter], None]
    read: Callable[[Namespace, Parameter], Any]


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _scalar_option(value_type: type) -> OptionGroup:
    def add_option(command: ArgumentParser, parameter: Parameter) -> None:
        required = parameter.default is parameter.empty
        flag = _to_flag(parameter.name)
        command.add_argument(
            flag, type=value_type, required=required, default=parameter.default
        )

    return OptionGroup(
        add_option, lambda options, parameter: getattr(options, parameter.name)
    )


def _add_stream_options(command: ArgumentParser, parameter: Parameter) -> None:
    add = command.add_argument
    add(
        "--every",
        help="keep running and look for new files this often, such as '1 minute'",
    )
    add("--files-per-batch", type=int, default=parameter.default.files_per_batch)


def _parse_stream_options(options: Namespace, parameter: Parameter) -> StreamSettings:
    return StreamSettings(options.files_per_batch, options.every)


def _policy_prefix(parameter: Parameter) -> str:
    return "" if parameter.name == "policy" else f"{parameter.name}_"


def _add_policy_options(command: ArgumentParser, parameter: Parameter) -> None:
    prefix = _policy_prefix(parameter)
    cutoffs = parameter.default.scale.cuts
    command.add_argument(
        _to_flag(f"{prefix}rating_cuts"),
        type=float,
        nargs=len(cutoffs),
        default=cutoffs,
        metavar="P",
        help="the rising default probabilities that separate the ratings",
    )
    for name, default in vars(parameter.default.terms).items():
        command.add_argument(_to_flag(prefix + name), type=float, default=default)


def _parse_policy_options(options: Namespace, parameter: Parameter) -> LendingPolicy:
    prefix = _policy_prefix(parameter)
    return LendingPolicy(
        replace(
            parameter.default.scale,
            cuts=tuple(getattr(options, f"{prefix}rating_cuts")),
        ),
        LoanTerms(
            *(getattr(options, prefix + field.name) for field in fields(LoanTerms))
        ),
    )


def _add_limit_options(command: ArgumentParser, parameter: Parameter) -> None:
    for field in fields(FitLimits):
        command.add_argument(_to_flag(field.name), type=int, default=field.default)


def _parse_limit_options(options: Namespace, parameter: Parameter) -> FitLimits:
    return FitLimits(*(getattr(options, field.name) for field in fields(FitLimits)))


def _add_boosting_options(command: ArgumentParser, parameter: Parameter) -> None:
    add = command.add_argument
    add(
        "--trees",
        type=int,
        help="trees per boosted model, in place of the standard 200",
    )
    add(
        "--max-bins",
        type=int,
        help="bins per feature of a boosted model, in place of 32",
    )


def _apply_boosting_overrides(
    settings: BoostingSettings, options: Namespace
) -> BoostingSettings:
    rounds = options.trees or settings.rounds
    max_bins = options.max_bins or settings.max_bins
    return replace(settings, rounds=rounds, max_bins=max_bins)


def _parse_booster_options(
    options: Namespace, parameter: Parameter
) -> BoostingSettings:
    return _apply_boosting_overrides(parameter.default, options)


def _parse_ensemble_options(
    options: Namespace, parameter: Parameter
) -> tuple[BoostingSettings, ...]:
    return tuple(
        _apply_boosting_overrides(settings, options) for settings in parameter.default
    )


def _add_training_options(command: ArgumentParser, parameter: Parameter) -> None:
    _add_boosting_options(command, parameter)
    _add_limit_options(command, parameter)
    add = command.add_argument
    defaults = parameter.default
    add("--selected-features", type=int, default=defaults.selected_features)
    add("--forest-bins", type=int, default=defaults.forest_bins)
    add("--no-oversampling", action="store_true", help="train on real rows only")
    add(
        "--neighbor-recall",
        type=float,
        help="oversample from this share of the true neighbours",
    )
    add(
        "--share-preparation",
        action="store_true",
        help="fit fill values and codes only once",
    )
    add("--seed", type=int, default=defaults.seed)


def _parse_training_options(
    options: Namespace, parameter: Parameter
) -> TrainingSettings:
    defaults = parameter.default
    oversampling = replace(defaults.oversampling, recall=options.neighbor_recall)
    return replace(
        defaults,
        share_preparation=options.share_preparation,
        selected_features=options.selected_features,
        oversampling=None if options.no_oversampling else oversampling,
        base_models=tuple(
            _apply_boosting_overrides(settings, options)
            for settings in defaults.base_models
        ),
        forest_bins=options.forest_bins,
        limits=_parse_limit_options(options, parameter),
        seed=options.seed,
    )


# Keyed by the parameter's type annotation. A parameter of any other type keeps its default.
OPTION_GROUPS = {
    "str": _scalar_option(str),
    "str | None": _scalar_option(str),
    "int": _scalar_option(int),
    "int | None": _scalar_option(int),
    "float": _scalar_option(float),
    "StreamSettings": OptionGroup(_add_stream_options, _parse_stream_options),
    "LendingPolicy": OptionGroup(_add_policy_options, _parse_policy_options),
    "FitLimits": OptionGroup(_add_limit_options, _parse_limit_options),
    "BoostingSettings": OptionGroup(_add_boosting_options, _parse_booster_options),
    "Sequence[BoostingSettings]": OptionGroup(
        _add_boosting_options, _parse_ensemble_options
    ),
    "TrainingSettings": OptionGroup(_add_training_options, _parse_training_options),
}
