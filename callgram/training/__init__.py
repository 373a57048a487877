"""Training of balanced random forests, gradient-boosted trees and neural networks."""
