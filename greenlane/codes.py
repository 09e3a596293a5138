"""Named constants for source system codes. Comparisons use these exact values."""

# leaves.decision_code
APPROVED = 1
REJECTED = 2
REDUCED = 4
ADVERSE_DECISIONS = (REJECTED, REDUCED)

# leaves.status_code: statuses that mark a leave as void
VOID_STATUSES = (8, 12, 13, 15)

# leaves.remark, upper-cased: prefixes indicating that the employer refused the leave
NOT_PROCESSED_REMARK = "NO TRAMITADA POR"
REJECTED_REMARK = "RECHAZADA POR EL EMPLEADOR"

# intake.continuation
FIRST_LEAVE = "N"
CONTINUATION = "S"

# intake.practitioner_type
MIDWIFE = "MATRONA"

# intake.dx_group
PSYCHIATRIC = "PSIQUIATRICAS"
MUSCULOSKELETAL = "OSTEOMUSCULARES"

# intake.reviewer: the substring identifying an automated account, and the signal for its claims.
# The two spellings differ on purpose.
AUTO_ACCOUNT_MARKER = "autvis"
AUTO_SIGNAL = "autovis"

# predictions.model_signal
GREEN = "VERDE"
RED = "ROJO"

# predictions.channel_code
ELECTRONIC = 3
