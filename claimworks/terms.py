"""Domain constants for the billing cycle.

A claim (837P) is acknowledged twice: for its syntax (999), then for its content (277CA). A claim
that is *rejected* at either step never reaches adjudication. A claim that passes both is
*adjudicated*: paid, partially paid or *denied*, with a remittance issued in each case.
"""

PROFESSIONAL_CLAIM = "837P"

SYNTAX_ACK = "999"
CONTENT_ACK = "277CA"
ACK_TYPES = (SYNTAX_ACK, CONTENT_ACK)

# Calendar days after submission within which each acknowledgment normally arrives.
ACK_DEADLINES = {SYNTAX_ACK: 3, CONTENT_ACK: 10}

ACCEPTED = "Accepted"
REJECTED = "Rejected"

PAID = "Paid"
PARTIAL_PAY = "Partial Pay"
DENIED = "Denied"
PENDING = "Pending"
CONTENT_REJECTED = "277CA Rejected"
SYNTAX_REJECTED = "999 Rejected"

PAID_STATUSES = (PAID, PARTIAL_PAY)
ADJUDICATED_STATUSES = (PAID, PARTIAL_PAY, DENIED)
REJECTED_STATUSES = (SYNTAX_REJECTED, CONTENT_REJECTED)

# Maps each claim status to the status code stored with it on the claim header.
STATUS_CODES = {
    PAID: "1",
    PARTIAL_PAY: "2",
    DENIED: "4",
    PENDING: "19",
    CONTENT_REJECTED: "A7",
    SYNTAX_REJECTED: "R",
}

PHYSICIAN = "MD"
