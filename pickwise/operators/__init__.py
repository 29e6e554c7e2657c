"""DataFrame operators: baskets, mining, outcomes, feed checks, statistics, graphs and models."""
