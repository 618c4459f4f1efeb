"""Resolve free-text profile locations to US states.

Decision rules:

* tokens are the lower-cased location split on each single space, with empty
  tokens and punctuation kept, so ``Texas,`` and multi-word names never match;
* the state is the first gazetteer state, in ascending abbreviation order,
  whose lower-cased abbreviation or name equals a token (so ``in`` means
  Indiana and ``West Virginia`` gives Virginia);
* cities are gazetteer cities of more than 50,000 people whose lower-cased
  name equals a token; each token occurrence counts;
* state and a city in it -> the state; state and cities elsewhere -> NULL;
  state and no city -> the state; no state and one city -> NULL; no state
  and two or more cities -> the fallback state (``Washington``); else NULL.

The gazetteers are small and fixed, so the default plan inlines them as
literal sets and maps (a hashed ``IN`` test guards each map lookup) and
resolves every row with native expressions: no join, no shuffle, and a hot
location costs no more than any other.  Gazetteers
larger than the literal bound are resolved with a join over the distinct
locations instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import split_spaces
from postlens.operators.lookup import BROADCAST_LIMIT, LookupTooLarge, bounded_rows, fits
from postlens.operators.ordering import number_within

FALLBACK_STATE = "Washington"
MIN_CITY_POPULATION = 50_000
CITY_COLUMNS = ["city", "state_name", "lat", "lng", "population", "density"]


def load_cities(cities: DataFrame, min_population: int = MIN_CITY_POPULATION) -> DataFrame:
    """Cities with more than ``min_population`` people, with lower-cased headers."""
    df = cities.toDF(*[c.lower() for c in cities.columns])
    return df.where(F.col("population") > min_population).select(*CITY_COLUMNS)


@dataclass
class Gazetteer:
    """State and city lookups, small enough to inline into a plan."""

    state_names: list[str]
    alias_priority: dict[str, int]
    city_states: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def from_tables(cls, states: DataFrame, cities: DataFrame | None) -> "Gazetteer":
        srows = sorted(bounded_rows(states.select("abrev", "name")), key=lambda r: r["abrev"])
        names = [r["name"] for r in srows]
        alias: dict[str, int] = {}
        for i, r in enumerate(srows, start=1):
            for key in (r["abrev"].lower(), r["name"].lower()):
                alias.setdefault(key, i)
        city_states: dict[str, list[str]] = {}
        city_rows = [] if cities is None else bounded_rows(load_cities(cities).select("city", "state_name"))
        for r in city_rows:
            city_states.setdefault(r["city"].lower(), []).append(r["state_name"])
        return cls(names, alias, city_states)

    def _alias_map(self) -> Column:
        return F.create_map(*[x for k, v in sorted(self.alias_priority.items()) for x in (F.lit(k), F.lit(v))])

    def _names(self) -> Column:
        return F.array(*[F.lit(n) for n in self.state_names])

    def _city_map(self) -> Column:
        if not self.city_states:
            return F.create_map().cast("map<string,array<string>>")
        pairs = []
        for k, v in sorted(self.city_states.items()):
            pairs += [F.lit(k), F.array(*[F.lit(s) for s in v])]
        return F.create_map(*pairs)

    def state_of(self, location: Column) -> Column:
        """First state, in priority order, named by a token of ``location``."""
        aliases = self._alias_map()
        keys = list(self.alias_priority)
        prio = F.array_min(F.transform(split_spaces(F.lower(location)),
                                       lambda t: F.when(t.isin(keys), F.try_element_at(aliases, t))))
        return F.try_element_at(self._names(), prio)

    def city_matches(self, location: Column) -> Column:
        """States of every (token occurrence, gazetteer city) match, in token order."""
        cities = self._city_map()
        keys = list(self.city_states)
        empty = F.array().cast("array<string>")
        if not keys:
            return F.when(location.isNotNull(), empty)
        return F.flatten(
            F.transform(split_spaces(F.lower(location)),
                        lambda t: F.when(t.isin(keys), F.try_element_at(cities, t)).otherwise(empty))
        )

    def resolve(self, location: Column, fallback: str | None = FALLBACK_STATE, accept_lone_city: bool = False) -> Column:
        """State name for a location under the decision rules, or NULL."""
        return decide(location, self.state_of(location), self.city_matches(location), fallback, accept_lone_city)


def decide(location: Column, state: Column, matches: Column, fallback: str | None = FALLBACK_STATE,
           accept_lone_city: bool = False) -> Column:
    """The decision rules over a location's state and its city-match states."""
    n = F.size(matches)
    with_state = F.when((n == 0) | F.array_contains(matches, state), state)
    lone = F.get(matches, 0) if accept_lone_city else F.lit(None).cast("string")
    without_state = F.when(n >= 2, F.lit(fallback)).when(n == 1, lone)
    return F.when(location.isNull(), F.lit(None).cast("string")).when(
        state.isNotNull(), with_state
    ).otherwise(without_state)


def _state_priorities(states: DataFrame) -> DataFrame:
    return number_within(states.select("abrev", "name"), None, ["abrev"], "priority")


def _location_tokens(df: DataFrame, location_col: str) -> DataFrame:
    """(_loc, _pos, _tok) of the distinct locations."""
    locs = df.select(F.col(location_col).alias("_loc")).where(F.col("_loc").isNotNull()).distinct()
    return locs.select("_loc", F.posexplode(split_spaces(F.lower("_loc"))).alias("_pos", "_tok"))


def _states_by_join(toks: DataFrame, states: DataFrame) -> DataFrame:
    """(_loc, _state) for locations with a token that names a state."""
    prio = _state_priorities(states)
    aliases = prio.select(F.lower("abrev").alias("_alias"), "name", "priority").unionByName(
        prio.select(F.lower("name").alias("_alias"), "name", "priority"))
    return (toks.join(aliases, toks["_tok"] == aliases["_alias"])
            .groupBy("_loc").agg(F.min_by("name", "priority").alias("_state")))


def _resolve_by_join(df: DataFrame, input_col: str, output_col: str, states: DataFrame, cities: DataFrame,
                     fallback: str | None) -> DataFrame:
    """The same rules as joins over distinct locations, for large gazetteers."""
    toks = _location_tokens(df, input_col)
    state = _states_by_join(toks, states)
    cl = load_cities(cities).select(F.lower("city").alias("_tok"), "state_name")
    city = (toks.join(cl, "_tok").groupBy("_loc")
            .agg(F.count("*").alias("_n"), F.collect_set("state_name").alias("_cstates")))
    both = state.join(city, "_loc", "full").select(
        "_loc",
        F.when(F.col("_state").isNotNull(),
               F.when(F.col("_n").isNull() | F.array_contains("_cstates", F.col("_state")), F.col("_state")))
        .when(F.col("_n") >= 2, F.lit(fallback)).alias("_resolved"),
    ).where(F.col("_resolved").isNotNull())
    return (df.join(both, df[input_col] == both["_loc"], "left")
            .drop("_loc").withColumnRenamed("_resolved", output_col))


def resolve_location(df: DataFrame, input_col: str, output_col: str, states: DataFrame, cities: DataFrame,
                     drop_unresolved: bool = True, fallback: str | None = FALLBACK_STATE) -> DataFrame:
    """Add ``output_col`` with the resolved state of ``input_col``.

    With ``drop_unresolved`` rows whose location resolves to no state are
    removed, as the enrichment stage does.
    """
    try:
        gaz = Gazetteer.from_tables(states, cities)
        loc = F.col(input_col)
        # The state and the city matches are separate projections, so each is
        # computed once per row however often the decision rules refer to it.
        staged = (df.withColumn("_state", gaz.state_of(loc))
                  .withColumn("_matches", gaz.city_matches(loc)))
        resolved = decide(loc, F.col("_state"), F.col("_matches"), fallback)
        if drop_unresolved:
            # Exploding a zero-or-one element array drops unresolved rows inside
            # the generator; a filter on the column would be pushed below the
            # projection and evaluate the whole resolution a second time.
            kept = F.filter(F.array(resolved), lambda x: x.isNotNull())
            return staged.select(*df.columns, F.explode(kept).alias(output_col))
        return staged.withColumn(output_col, resolved).drop("_state", "_matches")
    except LookupTooLarge:
        out = _resolve_by_join(df, input_col, output_col, states, cities, fallback)
    return out.where(F.col(output_col).isNotNull()) if drop_unresolved else out


def match_state(locations: DataFrame, location_col: str, states: DataFrame) -> DataFrame:
    """``location, state``: the first state named by a token of each location."""
    location = F.col(location_col)
    try:
        state = Gazetteer.from_tables(states, None).state_of(location)
        return locations.select(location.alias("location"), state.alias("state"))
    except LookupTooLarge:
        named = _states_by_join(_location_tokens(locations, location_col), states)
        return (locations.select(location.alias("location")).join(named, F.col("location") == named["_loc"], "left")
                .select("location", F.col("_state").alias("state")))


def match_cities(locations: DataFrame, location_col: str, cities: DataFrame) -> DataFrame:
    """One row per (location, token position, matching city) with the city's state."""
    toks = locations.select(
        F.col(location_col).alias("location"),
        F.posexplode(split_spaces(F.lower(location_col))).alias("token_pos", "token"),
    )
    cl = load_cities(cities).select("city", "state_name", F.lower("city").alias("token"))
    small = F.broadcast(cl) if fits(cl, BROADCAST_LIMIT) else cl
    return toks.join(small, "token").select("location", "token_pos", "city", "state_name")
