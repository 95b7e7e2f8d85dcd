"""Predictive models that identify learners who need reminders and phone numbers at risk of delivery failure."""
