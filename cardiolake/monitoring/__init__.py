"""Performance monitoring for the deployed model, based on its stored predictions."""
