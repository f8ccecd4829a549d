"""Read inputs, stage intermediate results and publish outputs."""
