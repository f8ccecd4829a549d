"""Used car price prediction: harmonise two sources and train models on the labelled one."""
