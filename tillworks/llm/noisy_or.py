"""Multiple-instance logistic regression: a bag is positive if any of its instances is."""

from typing import NamedTuple

import numpy as np

STEPS = 400
LEARNING_RATE = 0.2
# Prior weight of a credible feature, i.e. one known to be informative.
PRIOR_WEIGHT = 3.0
# L1 penalties on a weight's deviation from its prior, for credible and uncertain features.
CREDIBLE_FEATURE_PENALTY = 0.1
UNCERTAIN_FEATURE_PENALTY = 0.6
SHRINKAGE = 0.01
# Minimum probability at which a feature is treated as credible.
CREDIBILITY_THRESHOLD = 0.95


class Bags(NamedTuple):
    """Bags of instances with sparse binary features.

    ``sizes`` counts all instances in each bag, but only those with a feature are stored. ``bag`` maps each
    stored instance to its bag, and ``instance`` and ``feature`` are the feature matrix's COO indices.
    """

    sizes: np.ndarray
    bag: np.ndarray
    instance: np.ndarray
    feature: np.ndarray


class NoisyOr(NamedTuple):
    """Noisy-OR model in which an instance's log odds are ``bias`` plus its features' ``weights``.

    ``size_discount`` times the log of the bag size is subtracted, because weak evidence occurs by chance
    in any sufficiently large bag. For each instance, the size is capped at the minimum of its features'
    ``size_limits``, so that negative instances cannot dilute strong evidence.
    """

    bias: float
    size_discount: float
    weights: np.ndarray
    size_limits: np.ndarray

    def hazards(self, bags: Bags) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``-log(1 - p)`` for each stored instance, for a featureless instance in each bag, and for each bag.

        In hazard space, the noisy-OR reduces to a sum.
        """
        base_log_odds = self.bias - self.size_discount * np.log(
            np.maximum(bags.sizes, 1)
        )
        evidence = np.bincount(bags.instance, self.weights[bags.feature], len(bags.bag))
        sizes = bags.sizes[bags.bag].astype(float)
        np.minimum.at(sizes, bags.instance, self.size_limits[bags.feature])
        log_odds = self.bias - self.size_discount * np.log(sizes) + evidence
        instance_hazard = np.logaddexp(0, log_odds)
        featureless_hazard = np.logaddexp(0, base_log_odds)
        return (
            instance_hazard,
            featureless_hazard,
            _count_featureless_instances(bags) * featureless_hazard
            + np.bincount(bags.bag, instance_hazard, len(base_log_odds)),
        )


def probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


def fit_noisy_or(
    bags: Bags, is_positive: np.ndarray, credibility: np.ndarray
) -> NoisyOr:
    """Maximise the penalised likelihood of the bag labels with Adam, keeping feature weights non-negative.

    ``credibility`` is the probability that each feature is informative on its own, and sets its prior weight.
    One instance can explain a bag, so a feature that always co-occurs with another would otherwise get no weight.
    """
    prior = PRIOR_WEIGHT * credibility
    l1_strength = CREDIBLE_FEATURE_PENALTY * credibility + UNCERTAIN_FEATURE_PENALTY * (
        1 - credibility
    )
    initial_bias = np.log((is_positive.sum() + 0.5) / (bags.sizes.sum() + 1000))
    parameters = np.concatenate([[initial_bias, 0.5], prior])
    momentum = np.zeros_like(parameters)
    variance = np.zeros_like(parameters)
    log_sizes = np.log(np.maximum(bags.sizes, 1))
    featureless_counts = _count_featureless_instances(bags)
    no_size_limits = np.full(len(prior), np.inf)
    for step in range(1, STEPS + 1):
        instance_hazard, featureless_hazard, bag_hazard = NoisyOr(
            *parameters[:2], parameters[2:], no_size_limits
        ).hazards(bags)
        hazard_grad = 1 - is_positive / np.maximum(probability(bag_hazard), 1e-12)
        instance_grad = hazard_grad[bags.bag] * probability(instance_hazard)
        bag_grad = hazard_grad * featureless_counts * probability(
            featureless_hazard
        ) + np.bincount(bags.bag, instance_grad, len(bag_hazard))
        weight_grad = np.bincount(
            bags.feature, instance_grad[bags.instance], len(prior)
        )
        deviation = parameters[2:] - prior
        penalty_grad = np.copysign(l1_strength, deviation) + SHRINKAGE * deviation
        gradient = np.concatenate(
            [[bag_grad.sum(), -bag_grad @ log_sizes], weight_grad + penalty_grad]
        )

        momentum += 0.1 * (gradient - momentum)
        variance += 0.01 * (gradient**2 - variance)
        update = (
            momentum / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-8)
        )
        parameters -= LEARNING_RATE * (1 - step / STEPS) * update
        parameters[1:] = np.maximum(parameters[1:], 0)
    return NoisyOr(
        *parameters[:2],
        parameters[2:],
        _size_discount_limits(bags, is_positive, credibility)
    )


def _size_discount_limits(
    bags: Bags, is_positive: np.ndarray, credibility: np.ndarray
) -> np.ndarray:
    """Return each feature's cap on the bag size used for discounting.

    A credible feature is not discounted unless it occurs in a negative bag, in which case its cap is the
    median positive bag size. Other features are uncapped.
    """
    in_negative_bag = (
        np.bincount(
            bags.feature, ~is_positive[bags.bag[bags.instance]], len(credibility)
        )
        > 0
    )
    median_size = max(np.median(bags.sizes[is_positive]), 1) if is_positive.any() else 1
    return np.where(
        credibility >= CREDIBILITY_THRESHOLD,
        np.where(in_negative_bag, median_size, 1),
        np.inf,
    )


def _count_featureless_instances(bags: Bags) -> np.ndarray:
    return bags.sizes - np.bincount(bags.bag, minlength=len(bags.sizes))
