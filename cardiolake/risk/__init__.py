"""The risk model: feature encoding, training, model selection, scoring and explanations."""
