"""Lazily load the tables in a data directory and prepare them as operator inputs."""

from functools import cached_property

from pyspark.sql import DataFrame

from starcast.jobs.loading import RawInputs
from starcast.operators.collaborative import CollaborativeFilter
from starcast.operators.features import (
    Profiles,
    derive_business_features,
    derive_user_features,
)
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import filter_valid_ratings
from starcast.sources.tables import Tables


class Inputs(Tables):
    @cached_property
    def ratings(self) -> DataFrame:
        return filter_valid_ratings(self.read("train_ratings"))

    @cached_property
    def holdout(self) -> DataFrame:
        return self.read("holdout_pairs")

    @cached_property
    def user_features(self) -> DataFrame:
        return derive_user_features(self.read("user_profiles"))

    @cached_property
    def business_features(self) -> DataFrame:
        return derive_business_features(self.read("business_profiles"))

    @cached_property
    def profiles(self) -> Profiles:
        return Profiles.derive(
            self.read("user_profiles"), self.read("business_profiles")
        )

    @cached_property
    def delivery(self) -> RawInputs:
        return RawInputs(
            *map(
                self.read,
                ("train_lines", "holdout_lines", "user_lines", "business_lines"),
            )
        )

    @cached_property
    def matrix(self) -> RatingMatrix:
        return RatingMatrix.build(self.ratings)

    @cached_property
    def cf_scores(self) -> DataFrame:
        """Holdout pairs scored with equal-weight collaborative filtering."""
        return CollaborativeFilter.fit(self.ratings).score(self.holdout)
