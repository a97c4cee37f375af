"""Analytics for observations, sites, the support desk and the social feed."""
