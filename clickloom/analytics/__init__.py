"""Budget, trend, audience, behaviour and fraud analytics built on the stored tables."""
